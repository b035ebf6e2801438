"""Physical plans: no nested-loop or cartesian joins, no Python evaluation in
the hot path, filters pushed into the Parquet scans, columns pruned."""

import contextlib
import io

import pytest

from metrospark.operators import records
from metrospark.operators.conform import attach_areas, source_areas
from metrospark.plans import attribution_jobs, panel_jobs, report_stats
from metrospark.sources import tables
from metrospark.sources.warehouse import write_and_reload

LAZY_QUERIES = [
    (panel_jobs, "concentration"),
    (panel_jobs, "shift_share"),
    (panel_jobs, "top_share_overall"),
    (panel_jobs, "name_pivot"),
    (panel_jobs, "panel_quality_checks"),
    (panel_jobs, "enriched_panel"),
    (panel_jobs, "rank_mobility"),
    (attribution_jobs, "point_in_polygon"),
    (attribution_jobs, "region_split"),
    (attribution_jobs, "region_counting_modes"),
    (attribution_jobs, "attribution_drop_report"),
    (report_stats, "report_headline_stats"),
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", LAZY_QUERIES, ids=[n for _, n in LAZY_QUERIES])
def test_no_nested_loops_or_python(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for bad in ("NestedLoop", "Cartesian", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_inventor_scan_reads_two_columns(spark, sf001):
    cpc, patents, inventors = (
        tables.read(spark, sf001, name) for name in ("patent_cpc", "patents", "patent_inventors")
    )
    plan = _plan(records.scoped_inventor_rows(cpc, patents, inventors, 2016, 2024))
    assert "ReadSchema: struct<patent_id:string,location_id:string>" in plan


def test_point_join_is_keyed_by_cell(spark, sf001):
    plan = _plan(attribution_jobs.point_in_polygon(spark, sf001))
    assert "Left keys [2]: [cx#" in plan


def test_inventors_are_read_once(spark, sf001):
    """The hot-key search and the join both read the rows that were written once."""
    plan = _plan(attribution_jobs.contributor_points(spark, sf001))
    assert "patent_inventors.parquet" not in plan and "patent_cpc.parquet" not in plan


def test_stored_report_lines_are_not_broadcast(spark, scratch):
    """Repeated lines take little disk, however much memory they need; only their areas may be broadcast."""
    lines = spark.range(5000).selectExpr("'10180' AS id_code", "'Abilene, TX' AS regional_title", "id AS n")
    lines = write_and_reload(lines, f"{scratch}/lines")
    boundaries = spark.createDataFrame([("10180", "Abilene, TX")], "geoid string, name string")
    overrides = spark.createDataFrame([], "old_code string, new_code string")
    found = attach_areas(lines, source_areas(lines, boundaries, overrides)).groupBy("region_id").count()
    assert "BuildLeft" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("10180", 5000)]
