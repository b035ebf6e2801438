"""Small cases with results worked out by hand."""

import numpy as np
import pytest
from metrospark.operators.rankings import leaders
from metrospark.operators.records import classify_by_exists, recent_us_patents
from metrospark.plans import attribution_jobs, report_stats
from metrospark.sources.warehouse import load_warehouse, write_parquet


def test_classification_rows(spark):
    rows = [
        ("a", "B64", "B64C"),
        ("b", "B64", "B64G"),
        ("c", "H04", "H04L"),
        ("d", "B64", None),
        ("d", None, "B64G"),
        ("e", None, None),
        ("f", None, "B64G"),
    ]
    cpc = spark.createDataFrame(rows, "patent_id string, subsection_id string, group_id string")
    got = dict(classify_by_exists(cpc).collect())
    assert got == {"a": "Aviation", "b": "Space", "d": "Space"}


def test_patent_years(spark):
    dates = ["2015-12-31", "2016-01-01", "2024-12-31", "2025-01-01", None, "", "2020"]
    rows = [(str(k), "US", "utility", d) for k, d in enumerate(dates)]
    patents = spark.createDataFrame(rows, "id string, country string, type string, date string")
    got = dict(recent_us_patents(patents, 2016, 2024).collect())
    assert got == {"1": 2016, "2": 2024, "6": 2020}


def test_leaders_of_an_empty_panel(spark):
    schema = "region_id string, region_name string, year int, value double"
    assert leaders(spark.createDataFrame([], schema), 5).collect() == []


def test_regression_needs_more_regions_than_terms(spark, monkeypatch):
    schema = "region_id string, patents double, population long, aland long, awater long, metro double"
    few = spark.createDataFrame([("1", 5.0, 10, 10, 1, 1.0), ("2", 6.0, 20, 30, 0, 0.0)], schema)
    monkeypatch.setattr(report_stats, "region_features", lambda *_: few)
    rows = report_stats.patenting_predictors(spark, "").collect()
    assert [r["term"] for r in rows] == [*report_stats.PREDICTORS, "intercept"]
    assert all(r["n"] == 2 and r["coefficient"] is None and r["r2"] is None for r in rows)


def test_warehouse_without_population(spark, scratch):
    core = spark.createDataFrame(
        [("1", "A", 2000, 1.0), ("2", "B", 2000, 3.0)],
        "region_id string, region_name string, year int, value double",
    )
    write_parquet(core, f"{scratch}/core_region_year")
    shapes = spark.createDataFrame([("1", "A", "{}")], "region_id string, region_name string, geometry string")
    write_parquet(shapes, f"{scratch}/regions_simplified")
    layers = load_warehouse(spark, scratch)
    assert {r["region_id"]: r["national_share"] for r in layers["enriched"].collect()} == {"1": 25.0, "2": 75.0}
    assert layers["regions"].count() == 1


def test_recent_shift_share(spark, monkeypatch):
    """The field grows from 10 to 15 (g = 0.5), Aviation from 8 to 8, Space from 2 to 7."""
    rows = [
        ("1", "A", 2016, "Aviation", 6.0),
        ("1", "A", 2024, "Aviation", 5.0),
        ("1", "A", 2016, "Space", 2.0),
        ("1", "A", 2024, "Space", 6.0),
        ("2", "B", 2016, "Aviation", 2.0),
        ("2", "B", 2024, "Aviation", 3.0),
        ("3", "C", 2024, "Space", 1.0),
        ("3", "C", 2020, "Space", 99.0),
    ]
    split = spark.createDataFrame(
        rows, "region_id string, region_name string, year int, category string, value double"
    )
    monkeypatch.setattr(attribution_jobs, "region_split", lambda *_: split)
    got = {r["region_id"]: tuple(r)[2:] for r in attribution_jobs.recent_shift_share(spark, "").collect()}
    assert got["1"] == pytest.approx((8.0, 11.0, 4.0, 1.0, -2.0, 3.0))
    assert got["2"] == pytest.approx((2.0, 3.0, 1.0, -1.0, 1.0, 1.0))
    assert got["3"] == pytest.approx((0.0, 1.0, 0.0, 0.0, 0.0, 1.0))
