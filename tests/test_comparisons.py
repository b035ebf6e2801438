"""Worked cases of the jobs that compare sources.  All names are made up."""

import json

from metrospark.operators.comparison import reconcile_records, series_seam
from metrospark.operators.crosswalk_review import name_join_losses, override_review
from metrospark.operators.places import place_attribution, place_index
from metrospark.sources.geojson import geometry_parts

AREAS = "id_code string, regional_title string, region_id string, region_name string, matched_by string, has_boundary boolean"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_losses_of_a_join_by_name(spark):
    areas = [
        ("1", "ALPHA", "A", "Alpha", "name", True),  # differs in case only
        ("2", "Old Beta", "B", "Beta", "code", True),
        ("3", "Beta", "B", "Beta", "name", True),
        ("4", "Old Gamma", "C", "Gamma", "code", True),
        ("5", "Nowhere", "D", "Nowhere", "code", False),
    ]
    counts = [("1", "ALPHA", "5", "-"), ("2", "Old Beta", "1,000", "1"), ("2", "Old Beta", "1,000", "1"), ("3", "Beta", "2", ""), ("4", "Old Gamma", "7", "0"), ("5", "Nowhere", "9", "9")]
    lines = spark.createDataFrame(counts, "id_code string, regional_title string, a string, b string")
    got = rows(name_join_losses(lines, spark.createDataFrame(areas, AREAS), ["a", "b"]))
    assert got == [("B", "Beta", 2004.0, 2.0, 2002.0, 1, 2), ("C", "Gamma", 7.0, 0.0, 7.0, 3, None)]


def test_every_verdict_on_an_override(spark):
    areas = [
        ("1", "SPRING LAKE, TX", "10", "x", "code", True),
        ("2", "Spring Lake–Bay, TX-OK", "99", "x", "code", False),
        ("3", "Spring Lake, CA", "10", "x", "code", True),
        ("4", "Elm-Oak, OK", "30", "x", "code", True),
        ("5", None, "10", "x", "code", True),
        ("6", "Spring Lake, TX", "10", "x", "name", True),
    ]
    boundaries = [("10", "Spring Lake-Bay City, TX"), ("20", "Elm, TX-OK"), ("40", "No State")]
    got = rows(override_review(spark.createDataFrame(areas, AREAS), spark.createDataFrame(boundaries, "geoid string, name string")))
    assert [(r[0], r[3], r[5]) for r in got] == [
        ("1", "10", "confirmed"),
        ("2", "10", "suggested"),
        ("3", None, "no_candidate"),
        ("4", "20", "conflict"),
        ("5", None, "no_candidate"),
    ]


def test_seam_of_two_series(spark):
    schema = "region_id string, year int, value double"
    report = spark.createDataFrame([("a", 2000, 1.0), ("b", 2000, 3.0), ("a", 2001, 2.0), ("a", 2002, 1.0), ("b", 2002, 1.0), ("a", 1999, 9.0)], schema)
    located = spark.createDataFrame([("a", 2000, 2.0), ("b", 2000, 6.0), ("a", 2002, 1.0), ("c", 2003, 5.0)], schema)
    got = {r.year: tuple(r)[1:] for r in series_seam(report, located, 2000, 2015).collect()}
    assert got[2000][:4] == (2, 4.0, 8.0, 2.0) and abs(got[2000][4] - 1) < 1e-12
    assert got[2001] == (1, 2.0, 0.0, 0.0, None)  # one region
    assert got[2002] == (2, 2.0, 1.0, 0.5, None)  # no spread on one side
    assert got[2003] == (1, 0.0, 5.0, None, None)
    assert len(got) == 4


def test_reconciliation(spark):
    api = [("1", "2020-01-01", ["B64C"]), ("2", None, None), ("3", "2020-01-01", [None, "B64G"]), ("4", None, [])]
    bulk = [("1", "2020-01-01", "Aviation"), ("2", None, "Space"), ("3", None, "Space"), ("5", None, "Aviation")]
    got = reconcile_records(
        spark.createDataFrame(api, "patent_id string, patent_date string, cpc_subclass_ids array<string>"),
        spark.createDataFrame(bulk, "patent_id string, date string, category string"),
    )
    assert rows(got) == [
        ("1", "both", True, True),
        ("2", "both", True, False),
        ("3", "both", False, True),
        ("4", "api_only", None, None),
        ("5", "bulk_only", None, None),
    ]


def test_places_by_majority(spark):
    square = lambda x: json.dumps({"type": "Polygon", "coordinates": [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 1], [x, 0]]]})
    shapes = spark.createDataFrame([("A", "Region A", square(0)), ("B", "Region B", square(2))], "region_id string, region_name string, geometry string")
    regions = shapes.select("region_id", "region_name", geometry_parts("geometry").alias("parts"))
    places = [("Elm", "TX", "B"), (" elm ", "tx", "B"), ("Elm", "TX", "A"), ("Oak", "TX", "B"), ("Oak", "TX", "A"), ("Élm", "TX", "A"), ("Elm", None, "A"), ("Elm", "OK", None)]
    located = [(str(i), c, s, "US", 0.5, {"A": 0.5, "B": 2.5, None: 9.0}[r]) for i, (c, s, r) in enumerate(places)]
    locations = spark.createDataFrame(located, "id string, city string, state string, country string, latitude double, longitude double")
    index = place_index(locations, regions, 0.5)
    assert {(r.place.city, r.place.state): r.region_id for r in index.collect()} == {("elm", "tx"): "B", ("oak", "tx"): "A", ("élm", "tx"): "A"}
    records = [
        ("2020-05-01", ["ELM", "Oak", "Nowhere", None], ["TX", "TX ", "TX", "TX"], ["B64G"]),
        ("2020-05-02", ["ÉLM", "ÉLM"], ["TX"], ["B64C"]),
        ("2020-05-03", None, None, ["B64C"]),
    ]
    schema = "patent_date string, inventor_cities array<string>, inventor_states array<string>, cpc_subclass_ids array<string>"
    got = rows(place_attribution(spark.createDataFrame(records, schema), index, regions))
    assert got == [
        ("A", "Region A", 2020, "Aviation", 1.0),
        ("A", "Region A", 2020, "Space", 0.333),
        ("B", "Region B", 2020, "Space", 0.333),
    ]
