"""Invariants on the real tables: the crosswalk keeps every line, weights of a
patent's located rows sum to one."""

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from metrospark.operators import attribution
from metrospark.operators.panel import statistical_area_rows
from metrospark.plans import panel_jobs
from metrospark.sources import tables
from metrospark.sources.geojson import geometry_parts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_panel_keeps_every_kept_line(spark, folder):
    rows = tables.class_report(spark, folder)
    years = len(tables.report_year_columns(rows))
    kept = statistical_area_rows(rows).count()
    panel = panel_jobs.all_class_panel(spark, folder)
    assert panel.count() == kept * years
    assert panel.filter(F.col("region_id").isNull() | F.col("value").isNull()).count() == 0


def test_weights_sum_to_one_per_patent(spark, folder):
    b = tables.region_boundaries(spark, folder)
    regions = b.select(
        F.col("geoid").alias("region_id"),
        F.col("name").alias("region_name"),
        geometry_parts("geometry").alias("parts"),
    )
    contrib = attribution.contributor_rows(
        tables.read(spark, folder, "patent_cpc"),
        tables.read(spark, folder, "patents"),
        tables.read(spark, folder, "patent_inventors"),
        tables.read(spark, folder, "locations"),
        regions,
        2016,
        2024,
        0.25,
    )
    per_patent = {}
    for r in contrib.select("patent_id", "n_rows").collect():
        per_patent[r["patent_id"]] = per_patent.get(r["patent_id"], Fraction(0)) + Fraction(1, r["n_rows"])
    assert per_patent and all(v == 1 for v in per_patent.values())
