"""Warehouse sinks and readers: Parquet datasets and line-delimited GeoJSON features.

A warehouse can be rebuilt in place.  Each build writes to a folder of its own, and only
then adds a line to the table ``published``, which names the folder that holds each
dataset now.  That line is one file, which Spark moves into place in one step.  So
readers see the old build until the new one is complete, and a build that stops half-way
changes nothing.  Folders of earlier builds stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset to a new path.  Large fact tables pass
    ``partition_by`` (for example year) so that later filters prune whole
    folders.

    Existing data is never replaced: a build writes into a fresh warehouse
    folder (by default a new one under the checkpoint root for every run), so
    an earlier snapshot stays readable until its owner removes it."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None):
    """Write a table and return a DataFrame over the written files.

    Downstream steps then read the materialised result instead of recomputing
    its lineage; a lost executor only costs a re-read, not a rebuild."""
    write_parquet(df, path, partition_by)
    # The declared schema keeps partition values such as class "060" as text.
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)


def new_build(name: str) -> str:
    """A new folder name within a warehouse."""
    return f"builds/{name}-{uuid.uuid4().hex[:12]}"


def published(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The folder within ``root`` that holds each published dataset now; None for one
    that was published empty."""
    try:
        log = spark.read.schema("number long, name string, folder string").parquet(f"{root}/published")
        latest = log.groupBy("name").agg(F.max(F.struct("number", "folder")).alias("last"))
        return {r["name"]: r["last"]["folder"] for r in latest.collect()}
    except AnalysisException:
        return {}


def publish(spark: SparkSession, root: str, folders: dict[str, str | None]) -> None:
    """Let readers of ``root`` find these datasets in these folders, all at once."""
    last = 0
    if published(spark, root):
        last = spark.read.parquet(f"{root}/published").agg(F.max("number")).first()[0]
    rows = [(last + 1, name, folder) for name, folder in folders.items()]
    lines = spark.createDataFrame(rows, "number long, name string, folder string")
    lines.coalesce(1).write.mode("append").parquet(f"{root}/published")


def replace_years(df: DataFrame, root: str, name: str, years: Iterable[int]) -> None:
    """Store the rows of ``years`` in a fact table kept by year, in place of what it had
    for them.  Other years stay as they are; a year without rows becomes empty."""
    spark, build, years = df.sparkSession, new_build(name), list(years)
    write_parquet(df.filter(F.col("year").isin(years)), f"{root}/{build}", ["year"])
    found = spark.read.schema(df.schema).parquet(f"{root}/{build}").select("year").distinct().collect()
    held = {r["year"] for r in found}
    publish(spark, root, {f"{name}/{y}": build if y in held else None for y in years})


def read_years(spark: SparkSession, root: str, name: str, schema, years: Iterable[int] | None = None) -> DataFrame:
    """A fact table kept by year, or only some years of it; no other folder is read."""
    wanted = None if years is None else {f"{name}/{y}" for y in years}
    by_build: dict[str, list[str]] = {}
    for key, build in published(spark, root).items():
        if build and key.startswith(f"{name}/") and (wanted is None or key in wanted):
            by_build.setdefault(build, []).append(f"{root}/{build}/year={key.rsplit('/', 1)[1]}")
    parts = [
        spark.read.schema(schema).option("basePath", f"{root}/{build}").parquet(*folders)
        for build, folders in by_build.items()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_geojson_features(
    df: DataFrame, path: str, id_col: str, name_col: str, geometry_col: str = "geometry"
) -> None:
    """One GeoJSON Feature per line with GEOID and NAME properties.

    ``geometry_col`` holds GeoJSON geometry text.  Each line is built with
    ``to_json`` on the executors, so the export never gathers the features on
    one machine; a line-delimited FeatureCollection is read by common GIS tools."""
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(F.col(id_col).alias("GEOID"), F.col(name_col).alias("NAME"))),
        F.lit(',"geometry":'),
        F.col(geometry_col),
        F.lit("}"),
    )
    df.select(feature.alias("value")).write.mode("errorifexists").text(path)


WAREHOUSE_LAYERS = {
    "panel": "patents_by_class_region_year",
    "core": "core_region_year",
    "population": "region_population",
    "recent_split": "recent_region_year_split",
    "centroids": "region_centroids",
    "regions": "regions_simplified",
}


def open_layers(spark: SparkSession, root: str, layers: dict[str, str] = WAREHOUSE_LAYERS) -> dict[str, DataFrame]:
    """The layers present under a warehouse folder, or in its latest build if builds were
    published there."""
    build = published(spark, root).get("build")
    out = {}
    for name, folder in layers.items():
        try:
            out[name] = spark.read.parquet(f"{root}/{build}/{folder}" if build else f"{root}/{folder}")
        except AnalysisException:
            continue
    return out


def load_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open the layers present under a warehouse folder.

    Returns a dict of DataFrames keyed by layer name; absent optional layers
    are left out; ``regions`` holds the simplified shapes.  With a core panel, an
    ``enriched`` layer (national share and, where the population exists, rate per
    100,000) is added and persisted, since dashboards and reports read it many
    times."""
    from ..operators.metrics import add_national_share, enrich

    out = open_layers(spark, root)
    if "core" in out:
        core, people = out["core"], out.get("population")
        enriched = add_national_share(core) if people is None else enrich(core, people)
        out["enriched"] = enriched.persist()
    return out
