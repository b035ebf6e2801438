"""Readers and writers round-trip exactly."""

import os

from pyspark.sql import functions as F
from metrospark.sources import geojson, tables
from metrospark.sources.warehouse import write_geojson_features


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _latin1(text):
    try:
        text.encode("latin-1")
        return True
    except (UnicodeEncodeError, AttributeError):
        return text is None


def test_population_csv_round_trip(spark, sf001, scratch):
    full = tables.population_estimates(spark, sf001)
    # Latin-1 cannot hold characters such as the en dash; only encodable rows round-trip
    est = spark.createDataFrame([r for r in full.collect() if _latin1(r["name"])], full.schema)
    assert est.filter(F.col("name").rlike("[\\x{80}-\\x{ff}]")).count() > 0
    path = os.path.join(scratch, "estimates_csv")
    upper = est.select([F.col(c).alias(c.upper()) for c in est.columns])
    upper.write.option("header", True).option("encoding", "ISO-8859-1").csv(path)
    back = tables.population_csv(spark, path)
    assert _rows(back.select(*est.columns)) == _rows(est)


def test_geojson_export_and_read_back(spark, sf001, scratch):
    b = tables.region_boundaries(spark, sf001)
    path = os.path.join(scratch, "features")
    write_geojson_features(b, path, "geoid", "name")
    back = geojson.read_features(spark, path)
    want = b.select("geoid", "name", geojson.geometry_parts("geometry").alias("parts"))
    got = back.select("geoid", "name", geojson.geometry_parts("geometry").alias("parts"))
    assert _rows(got) == _rows(want)


def test_feature_collection_document(spark, scratch):
    path = os.path.join(scratch, "collection.json")
    with open(path, "w") as fh:
        fh.write(
            '{"type": "FeatureCollection", "features": [\n'
            '  {"type": "Feature", "properties": {"GEOID": "10001", "NAME": "Alpha"},\n'
            '   "geometry": {"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,0]]]}}\n]}'
        )
    rows = geojson.read_features(spark, path, multi_line=True).collect()
    assert [(r["geoid"], r["name"]) for r in rows] == [("10001", "Alpha")]
    parts = geojson.geometry_parts(F.lit(rows[0]["geometry"]))
    assert spark.range(1).select(F.size(parts).alias("n")).first()["n"] == 1
