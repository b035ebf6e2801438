"""Rebuilding a warehouse in place, and answering from it."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrospark.plans import attribution_jobs
from metrospark.sources.warehouse import  read_years, replace_years

CORE = "region_id string, region_name string, year int, value double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(data_root, tmp_path_factory):
    """A copy of the smallest tables, of which a test can change some."""
    folder = tmp_path_factory.mktemp("inputs")
    for name in os.listdir(f"{data_root}/sf0.001"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}", folder / name)
    return folder


def test_years_are_replaced_one_by_one(spark, tmp_path):
    root, schema = str(tmp_path), "region_id string, value double, year int"
    table = lambda *data: spark.createDataFrame(list(data), schema)
    read = lambda years=None: read_years(spark, root, "facts", schema, years)
    assert rows(read()) == []
    replace_years(table(("a", 1.0, 2016), ("b", 2.0, 2017), ("c", 3.0, 2018)), root, "facts", [2016, 2017, 2018])
    replace_years(table(("x", 9.0, 2017), ("no", 9.0, 2016)), root, "facts", [2017, 2018])
    assert rows(read()) == [("a", 1.0, 2016), ("x", 9.0, 2017)]
    assert rows(read([2017, 2018])) == [("x", 9.0, 2017)]
    assert {os.path.basename(os.path.dirname(f)) for f in read([2016]).inputFiles()} == {"year=2016"}


def test_shares_and_classes_add_up(spark, sf001, tmp_path):
    mix = attribution_jobs.region_specialisation(spark, sf001, warehouse=str(tmp_path / "a"))
    sums = mix.groupBy("region_id").sum("share").collect()
    assert sums and all(abs(s[1] - 100) < 1e-9 for s in sums)
    by_class = attribution_jobs.region_attribution_by_class(spark, sf001, warehouse=str(tmp_path / "b"))
    own = by_class.groupBy("region_id", "year").agg(F.sum("value").alias("value"), F.count("*").alias("n"))
    total = {(r.region_id, r.year): r.value for r in attribution_jobs.region_year_rollup(spark, sf001).collect()}
    assert own.count() == len(total)
    # Each class, and each of two categories and their sum, is rounded to three decimals.
    assert all(abs(r.value - total[r.region_id, r.year]) <= 0.0005 * (r.n + 3) + 1e-9 for r in own.collect())
