"""Rankings, leaders and top-k selections over the panel.

Every global top-k here is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so no task ever holds a whole table.  Ranks over the k
survivors are then numbered on at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even, safe_ratio
from ..functions.text import normalize_name
from ..session import new_work_dir
from ..sources.warehouse import write_and_reload


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the (already limited, hence small) rows 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(rows: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order``, however many there are.

    The rows are sorted over many tasks and stored with their task and place in it; only
    the row counts of the tasks are then added up."""
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = write_and_reload(placed, f"{new_work_dir(rows.sparkSession, 'ranks')}/rows")
    # The upper bits of the place are the task, the lower 33 count its rows from 0.
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.count("*").alias("_n"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(F.broadcast(tasks), "_task").select(*rows.columns, (F.col("_before") + place + 1).alias(out))


def region_totals(panel: DataFrame, keys=("region_id", "region_name")) -> DataFrame:
    return panel.groupBy(*keys).agg(F.sum("value").alias("value"))


def leaders(panel: DataFrame, n: int = 5) -> DataFrame:
    """Top n (region_id, region_name) by all-years total; rank 1..n."""
    order = [F.col("value").desc(), F.col("region_id").asc(), F.col("region_name").asc()]
    top = region_totals(panel).orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "region_id", "region_name", "value")


def top_region_ids(panel: DataFrame, n: int) -> DataFrame:
    """The n region ids with the largest all-years totals (ties: smaller id)."""
    return (
        panel.groupBy("region_id")
        .agg(F.sum("value").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("region_id").asc())
        .limit(n)
        .select("region_id")
    )


def top_regions_sample(panel: DataFrame, n: int = 40) -> DataFrame:
    """Every row of the n regions with the largest totals.  The id list has at
    most n rows, so it is broadcast to a semi join."""
    return panel.join(F.broadcast(top_region_ids(panel, n)), "region_id", "left_semi")


def rank_mobility(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Ranks per year of the top_n regions among themselves (no shared ranks)."""
    cohort = panel.join(F.broadcast(top_region_ids(panel, top_n)), "region_id", "left_semi")
    w = Window.partitionBy("year").orderBy(
        F.col("value").desc(), F.col("region_id").asc(), F.col("region_name").asc()
    )
    return cohort.select(
        "year",
        F.row_number().over(w).cast("int").alias("rank"),
        "region_id",
        "region_name",
        "value",
    )


def top_rows(df: DataFrame, metric: str, n: int, cols: list[str]) -> DataFrame:
    """Top n rows by ``metric`` (NULLs last), ties by region_id, region_name."""
    order = [F.col(metric).desc_nulls_last(), F.col("region_id").asc(), F.col("region_name").asc()]
    return _ranked(df.orderBy(*order).limit(n), order).select("rank", *cols)


def top_share_overall(panel: DataFrame, n: int = 10) -> DataFrame:
    """The n region names with the largest totals and their combined share of
    the whole panel, in percent with one decimal (same in every row)."""
    order = [F.col("value").desc(), F.col("region_name").asc()]
    top = panel.groupBy("region_name").agg(F.sum("value").alias("value")).orderBy(*order).limit(n)
    grand = panel.agg(F.sum("value")).scalar()
    kept = top.agg(F.sum("value")).scalar()
    share = round_half_even(safe_ratio(kept, grand) * 100.0, 1)
    return _ranked(top, order).select("rank", "region_name", "value", share.alias("top10_share"))


def growth_extremes(growth: DataFrame, n: int = 12) -> DataFrame:
    """First n and last n rows of a growth table ordered by unrounded growth
    descending (ties region_id, region_name); a row in both appears once.
    ``growth`` must carry ``cagr_raw``."""
    desc = [F.col("cagr_raw").desc(), F.col("region_id").asc(), F.col("region_name").asc()]
    asc = [F.col("cagr_raw").asc(), F.col("region_id").desc(), F.col("region_name").desc()]
    cols = ["region_id", "region_name", "start_value", "end_value", "cagr"]
    first = growth.orderBy(*desc).limit(n).select(*cols)
    last = growth.orderBy(*asc).limit(n).select(*cols)
    return first.unionByName(last).distinct()


def validation_ranking(
    core: DataFrame, control: DataFrame, year: int = 2012, n_rebuilt: int = 8, n_control: int = 5
) -> DataFrame:
    """Rebuilt ranking of one year beside the control list, joined on rank."""
    r_order = [F.col("value").desc(), F.col("region_id").asc(), F.col("region_name").asc()]
    rebuilt = _ranked(
        core.filter(F.col("year") == year)
        .select("region_id", "region_name", "value")
        .orderBy(*r_order)
        .limit(n_rebuilt),
        r_order,
    )
    c_order = [F.col("control_value").desc(), F.col("control_title").asc()]
    ctrl = _ranked(
        control.filter(F.col("regional_title").isNotNull() & F.col("count_2012").isNotNull())
        .select(
            F.col("regional_title").alias("control_title"),
            F.col("count_2012").alias("control_value"),
        )
        .orderBy(*c_order)
        .limit(n_control),
        c_order,
    )
    both = rebuilt.join(F.broadcast(ctrl), "rank", "left")
    same = F.when(
        F.col("region_name").isNotNull() & F.col("control_title").isNotNull(),
        normalize_name("region_name") == normalize_name("control_title"),
    )
    return both.select(
        "rank",
        "region_id",
        "region_name",
        "value",
        "control_title",
        "control_value",
        same.alias("same_name"),
    )
