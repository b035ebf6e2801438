import json

import pytest

from metrospark.operators import attribution

SQUARE_A = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
SQUARE_B = json.dumps({"type": "Polygon", "coordinates": [[[2, 0], [3, 0], [3, 1], [2, 1], [2, 0]]]})


@pytest.fixture()
def inputs(spark):
    from metrospark.sources.geojson import geometry_parts

    cpc = spark.createDataFrame(
        [("p1", "B64", "B64C"), ("p1", "B64", "B64C"), ("p2", "B64", "B64G"), ("p3", "A01", "A01B")],
        "patent_id string, subsection_id string, group_id string",
    )
    patents = spark.createDataFrame(
        [("p1", "US", "utility", "2018-05-01"), ("p2", "US", "utility", "2019-01-01"),
         ("p3", "US", "utility", "2019-01-01")],
        "id string, country string, type string, date string",
    )
    # p1: two rows in A, one in B, one outside every region; p2: one row abroad, one without a location
    inventors = spark.createDataFrame(
        [("p1", "la"), ("p1", "la2"), ("p1", "lb"), ("p1", "lout"), ("p2", "lfr"), ("p2", None), ("p3", "la")],
        "patent_id string, location_id string",
    )
    locations = spark.createDataFrame(
        [("la", "US", 0.5, 0.5), ("la2", "US", 0.25, 0.75), ("lb", "US", 0.5, 2.5),
         ("lout", "US", 0.5, 5.0), ("lfr", "FR", 0.5, 0.5)],
        "id string, country string, latitude double, longitude double",
    )
    b = spark.createDataFrame([("A", "Region A", SQUARE_A), ("B", "Region B", SQUARE_B)],
                              "region_id string, region_name string, geometry string")
    regions = b.select("region_id", "region_name", geometry_parts("geometry").alias("parts"))
    return cpc, patents, inventors, locations, regions


def test_counting_rules(inputs):
    cpc, patents, inventors, locations, regions = inputs
    contrib = attribution.contributor_rows(cpc, patents, inventors, locations, regions, 2016, 2024, 0.5)
    split = {(r["region_id"], r["category"]): r["value"] for r in attribution.region_split(contrib, regions).collect()}
    assert split == {("A", "Aviation"): 0.5, ("B", "Aviation"): 0.25}
    modes = {(r["region_id"], r["mode"]): r["value"] for r in attribution.counting_modes(contrib).collect()}
    assert modes == {("A", "fractional"): 0.5, ("B", "fractional"): 0.5, ("A", "whole"): 1.0, ("B", "whole"): 1.0}


def test_drop_report_accounts_for_every_row(inputs):
    cpc, patents, inventors, locations, regions = inputs
    rep = {r["reason"]: (r["rows"], r["weight"]) for r in
           attribution.drop_report(cpc, patents, inventors, locations, regions, 2016, 2024, 0.5).collect()}
    assert rep == {
        "attributed": (3, 0.75),
        "outside_regions": (1, 0.25),
        "non_us": (1, None),
        "no_location": (1, None),
    }


def test_exact_reciprocal_sum_rounds_true_ties(spark):
    rows = [("g", 48)] * 3 + [("h", 16)] * 1 + [("k", 3)] * 3
    df = spark.createDataFrame(rows, "g string, n long")
    got = {r["g"]: r["value"] for r in attribution.exact_reciprocal_sum(df, ["g"], "n", 3).collect()}
    assert got == {"g": 0.062, "h": 0.062, "k": 1.0}


def test_hot_key_split_join_matches_plain_join(spark):
    from metrospark.operators.joins import skew_split_join

    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None)], "id long, key string"
    )
    dim = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "key string, v int")
    for how in ("inner", "left"):
        want = sorted(fact.join(dim, "key", how).select("id", "key", "v").collect())
        got = sorted(skew_split_join(fact, dim, "key", how, hot_share=0.1).select("id", "key", "v").collect())
        assert got == want
