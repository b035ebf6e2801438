"""GeoJSON geometry text -> nested polygon arrays, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._util import as_col
from ..functions.codes import pad_code

_POLYGON = "struct<coordinates:array<array<array<double>>>>"
_MULTI = "struct<coordinates:array<array<array<array<double>>>>>"

PARTS_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def geometry_parts(c) -> Column:
    """Parts -> rings -> vertices (x = longitude, y = latitude) of a Polygon or
    MultiPolygon; a Polygon becomes a one-part list.  Vertices are kept as
    written, closing vertex included.  Other types give NULL."""
    c = as_col(c)
    kind = F.get_json_object(c, "$.type")
    coords = F.when(kind == "Polygon", F.array(F.from_json(c, _POLYGON)["coordinates"])).when(
        kind == "MultiPolygon", F.from_json(c, _MULTI)["coordinates"]
    )
    return F.transform(
        coords,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))
            ),
        ),
    )


def _all_vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def bbox(parts) -> list[Column]:
    """min_x, min_y, max_x, max_y over every vertex of every part."""
    v = _all_vertices(as_col(parts))
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return [
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    ]


def boundary_scan(boundaries: DataFrame) -> DataFrame:
    """region_id (zero-padded geoid), region_name, parts and bounding box."""
    parsed = boundaries.select(
        pad_code("geoid").alias("region_id"),
        F.col("name").alias("region_name"),
        geometry_parts("geometry").alias("parts"),
    )
    return parsed.select("region_id", "region_name", "parts", *bbox("parts"))


def read_features(spark, path: str, multi_line: bool = False) -> DataFrame:
    """GeoJSON features -> (geoid, name, geometry text).

    Accepts line-delimited features (one Feature per line, as the exporter
    writes them, read in parallel) or, with ``multi_line``, a FeatureCollection
    document.  ``geometry`` is kept as text so Polygons and MultiPolygons share
    one column; ``geometry_parts`` parses it."""
    feature = "struct<properties:map<string,string>, geometry:string>"
    if multi_line:
        doc = spark.read.option("multiLine", True).schema(
            f"type string, features array<{feature}>"
        ).json(path)
        feats = doc.select(F.explode("features").alias("f"))
    else:
        feats = spark.read.text(path).select(F.from_json("value", feature).alias("f"))
    props = F.col("f.properties")
    return feats.select(
        F.coalesce(props["GEOID"], props["geoid"]).alias("geoid"),
        F.coalesce(props["NAME"], props["name"]).alias("name"),
        F.col("f.geometry").alias("geometry"),
    )
