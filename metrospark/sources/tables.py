"""Readers for the raw warehouse inputs.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Region codes
and count cells are declared as text so that they never become numbers.
Readers only select columns; Catalyst prunes the scan to the columns a job
actually uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

REPORT_YEAR_COLUMN = re.compile(r"^count_(\d{4})$")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with every column as text."""
    df = read(spark, data_dir, "class_report")
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def report_year_columns(df: DataFrame) -> dict[str, int]:
    """Year columns of a wide report (``count_2000`` ...), found by name."""
    out = {}
    for c in df.columns:
        m = REPORT_YEAR_COLUMN.match(c)
        if m:
            out[c] = int(m.group(1))
    return out


def region_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "region_boundaries").select(
        F.col("geoid").cast("string").alias("geoid"),
        F.col("name").cast("string").alias("name"),
        F.col("lsad").cast("string").alias("lsad"),
        "aland",
        "awater",
        F.col("geometry").cast("string").alias("geometry"),
    )


def code_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "code_overrides").select(
        F.col("old_code").cast("string").alias("old_code"),
        F.col("new_code").cast("string").alias("new_code"),
    )


def control_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "control_ranking").select(
        F.col("regional_title").cast("string").alias("regional_title"),
        F.col("count_2012").cast("double").alias("count_2012"),
    )


def population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read(spark, data_dir, "population_estimates")
    text = ["sumlev", "cbsa", "mdiv", "stcou", "name", "lsad"]
    return df.select(
        [F.col(c).cast("string").alias(c) for c in text]
        + [F.col(c).cast("long").alias(c) for c in df.columns if c not in text]
    )


# Column types of the population estimates file; codes stay text.
POPULATION_CSV_SCHEMA = (
    "sumlev string, cbsa string, mdiv string, stcou string, name string, lsad string,"
    " census2010pop bigint, estimatesbase2010 bigint,"
    + ",".join(f" popestimate{y} bigint" for y in range(2010, 2020))
)


def population_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the estimates as published: a CSV with a header, Latin-1 text and
    a declared schema, so that area codes such as ``01234`` keep their zeros.
    Column names are matched case-insensitively to the declared ones."""
    raw = spark.read.option("header", True).option("encoding", encoding).csv(path)
    wanted = [f.strip().split(" ")[0] for f in POPULATION_CSV_SCHEMA.split(",")]
    by_lower = {c.lower(): c for c in raw.columns}
    types = dict(f.strip().split(" ") for f in POPULATION_CSV_SCHEMA.split(","))
    return raw.select(
        [
            (F.col(by_lower[c]) if c in by_lower else F.lit(None)).cast(types[c]).alias(c)
            for c in wanted
        ]
    )
