import pytest
from pyspark.sql import functions as F

from metrospark.operators import conform, growth, rankings
from metrospark.operators.concentration import concentration
from metrospark.operators.panel import conform_report_rows

# Invented two-region panel: region B's class Y starts at zero.
PANEL = [
    ("A", "A", 2000, 10.0, "X"), ("A", "A", 2002, 20.0, "X"),
    ("A", "A", 2000, 10.0, "Y"), ("A", "A", 2002, 10.0, "Y"),
    ("B", "B", 2000, 30.0, "X"), ("B", "B", 2002, 30.0, "X"),
    ("B", "B", 2000, 0.0, "Y"), ("B", "B", 2002, 5.0, "Y"),
]


@pytest.fixture()
def panel(spark):
    return spark.createDataFrame(
        PANEL, "region_id string, region_name string, year int, value double, class_label string"
    )


def test_shift_share_parts(panel):
    rows = {r["region_id"]: r for r in growth.shift_share(panel, 2000, 2002, 12).collect()}
    a, b = rows["A"], rows["B"]
    assert (a["ns"], a["im"], a["cs"], a["actual_change"]) == (6.0, 1.5, 2.5, 10.0)
    assert (b["ns"], b["im"], b["cs"], b["actual_change"]) == (9.0, -1.5, -7.5, 5.0)
    # a zero-start cell adds nothing to the parts but counts in the change
    assert b["ns"] + b["im"] + b["cs"] == 0.0


def test_growth_table(panel):
    rows = {r["region_id"]: r["cagr"] for r in growth.growth_table(panel, 2000, 2002, 0).collect()}
    assert rows == {"A": 21.5, "B": 7.8}
    assert growth.growth_table(panel, 2000, 2002, 1000).count() == 0
    with pytest.raises(ValueError):
        growth.growth_table(panel, 2002, 2002)


def test_rank_mobility_ranks_within_cohort(spark):
    rows = [(f"R{i}", f"N{i}", y, float(i * 10 + y % 3)) for i in range(6) for y in (2000, 2001)]
    df = spark.createDataFrame(rows, "region_id string, region_name string, year int, value double")
    out = rankings.rank_mobility(df, 3).collect()
    assert {r["region_id"] for r in out} == {"R5", "R4", "R3"}
    assert sorted(r["rank"] for r in out if r["year"] == 2000) == [1, 2, 3]


def test_crosswalk_worked_case(spark):
    boundaries = spark.createDataFrame(
        [("10001", "Alpha-Beta, XX", "M1"), ("10080", "Gamma-New, YY", "M1")],
        "geoid string, name string, lsad string",
    )
    overrides = spark.createDataFrame([("10100", "10080")], "old_code string, new_code string")
    rows = spark.createDataFrame(
        [
            ("244", "Metropolitan Statistical Area", "199999", "alpha beta xx", "3"),
            ("244", "Metropolitan Statistical Area", "110100", "Gamma-Old, YY", "1,234"),
            ("244", "Metropolitan Statistical Area", "777", "Nowhere", "-"),
            ("244", "Metropolitan Statistical Area", "-- Subtotal --", "Subtotal", "9"),
            ("244", None, "188888", "No level", "9"),
        ],
        "class_code string, regional_level string, id_code string, regional_title string, count_2000 string",
    )
    panel = {r["region_id"]: r for r in conform_report_rows(rows, boundaries, overrides, {"count_2000": 2000}).collect()}
    assert set(panel) == {"10001", "10080", "00777"}
    assert panel["10080"]["region_name"] == "Gamma-New, YY" and panel["10080"]["value"] == 1234.0
    assert panel["00777"]["region_name"] == "Nowhere" and panel["00777"]["value"] == 0.0
    areas = {r["id_code"]: r for r in conform.source_areas(rows.filter("id_code rlike '^[0-9]+$' and regional_level is not null"), boundaries, overrides).collect()}
    assert areas["199999"]["matched_by"] == "name"
    assert areas["110100"]["matched_by"] == "code" and areas["110100"]["has_boundary"]
    cov = conform.coverage(rows.filter("id_code rlike '^[0-9]+$' and regional_level is not null"), boundaries, overrides).first()
    assert (cov["matched"], cov["total"]) == (2, 3)


def test_union_class_reports_round_trip(spark, sf001):
    from metrospark.operators.panel import union_class_reports
    from metrospark.sources import tables

    report = tables.class_report(spark, sf001)
    codes = sorted(r["class_code"] for r in report.select("class_code").distinct().collect())
    parts = {c: report.filter(F.col("class_code") == c).drop("class_code") for c in codes}
    back = union_class_reports(parts).select(*report.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
