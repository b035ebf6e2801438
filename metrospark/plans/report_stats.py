"""Report-level figures over the panel.  Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import growth, profile, rankings
from ..operators.concentration import concentration
from ..sources import tables
from . import panel_jobs

FIGURE_SCHEMA = "figure string, subject string, value double"


def approx_rate_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000):
    """Approximate 10th, 50th and 90th percentiles of per_100k per year.
    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1 / accuracy), so no year is ever sorted in one task."""
    rows = panel_jobs.enriched_core(spark, data_dir).filter(F.col("per_100k").isNotNull())
    q = F.percentile_approx("per_100k", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(q.alias("_q")).select(
        "year",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def _fig(df: DataFrame, figure: str, subject, value) -> DataFrame:
    return df.select(
        F.lit(figure).alias("figure"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        value.cast("double").alias("value"),
    )


def report_headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published headline figures as (figure, subject, value) rows: window,
    size, total, peak, top-ten share, concentration at both ends of the window,
    growth extremes, per-capita leader and shift-share leaders.

    Every figure is a small aggregate over the same lazily built panel; the
    union runs as one query, and Spark reuses identical exchanges across its
    branches."""
    from ..operators import metrics
    from ..operators.panel import core_slice

    allcls = panel_jobs.all_class_panel(spark, data_dir)
    core = core_slice(allcls)
    enriched = metrics.enrich(core, panel_jobs.population(spark, data_dir))
    prof = profile.panel_profile(core)
    peak = profile.peak_year(core)
    conc = concentration(core)
    ends = conc.filter(
        F.col("year").isin(core.agg(F.min("year")).scalar(), core.agg(F.max("year")).scalar())
    )
    g = growth.growth_table(core, panel_jobs.START, panel_jobs.END, 30.0, keep_raw=True)
    fastest = g.orderBy(F.col("cagr_raw").desc(), "region_id").limit(1)
    slowest = g.orderBy(F.col("cagr_raw").asc(), "region_id").limit(1)
    pc = rankings.top_rows(
        enriched.filter((F.col("year") == panel_jobs.END) & (F.col("population") > 250000)),
        "per_100k",
        1,
        ["region_id", "region_name", "per_100k"],
    )
    ss = growth.shift_share(allcls, panel_jobs.START, panel_jobs.END, 12)
    top10 = rankings.top_share_overall(core, 10).filter(F.col("rank") == 1)
    leader = rankings.leaders(core, 1)
    parts = [
        _fig(prof, "first_year", None, F.col("first_year")),
        _fig(prof, "last_year", None, F.col("last_year")),
        _fig(prof, "regions", None, F.col("regions")),
        _fig(prof, "rows", None, F.col("rows")),
        _fig(peak, "total", None, F.col("total")),
        _fig(peak, "peak_year", None, F.col("peak_year")),
        _fig(peak, "peak_value", None, F.col("peak_value")),
        _fig(leader, "leader_total", F.col("region_name"), F.col("value")),
        _fig(top10, "top10_share", None, F.col("top10_share")),
        _fig(ends, "hhi", F.col("year"), F.col("hhi")),
        _fig(ends, "top5_share", F.col("year"), F.col("top5_share")),
        _fig(fastest, "fastest_growth", F.col("region_name"), F.col("cagr")),
        _fig(slowest, "slowest_growth", F.col("region_name"), F.col("cagr")),
        _fig(pc, "per_100k_leader", F.col("region_name"), F.col("per_100k")),
        _fig(
            ss.orderBy(F.col("cs").asc(), "region_id").limit(1),
            "largest_competitive_loss",
            F.col("region_name"),
            F.col("cs"),
        ),
        _fig(
            ss.orderBy(F.col("cs").desc(), "region_id").limit(1),
            "largest_competitive_gain",
            F.col("region_name"),
            F.col("cs"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region with a boundary and a 2010 population: core-panel total over
    the report window, population, land and water area, metro flag."""
    core = panel_jobs.core_panel(spark, data_dir)
    totals = core.groupBy("region_id").agg(F.sum("value").alias("patents"))
    pop = panel_jobs.population(spark, data_dir).filter(F.col("year") == 2010).groupBy(
        "region_id"
    ).agg(F.max("population").alias("population"))
    bnd = (
        tables.region_boundaries(spark, data_dir)
        .groupBy(F.col("geoid").alias("region_id"))
        .agg(
            F.max("aland").alias("aland"),
            F.max("awater").alias("awater"),
            F.max(F.when(F.col("lsad") == "M1", 1.0).otherwise(0.0)).alias("metro"),
        )
    )
    return totals.join(pop, "region_id").join(bnd, "region_id").filter(
        (F.col("population") > 0) & (F.col("aland") > 0)
    )


PREDICTORS = ["log_population", "log_density", "log_water", "metro"]


def patenting_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of log(1 + patents) on log population, log
    density, log(1 + water area) and a metro flag, one observation per region.

    Spark ML's normal-equation solver aggregates the Gram matrix across the
    executors; only the small coefficient summary reaches the driver.  Returns
    one row per term with coefficient, standard error, t and p values, plus
    the fit's R^2 and observation count in every row.  With too few regions for a
    fit, the figures are NULL and the count says why."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = region_features(spark, data_dir).select(
        F.log1p("patents").alias("label"),
        F.log(F.col("population").cast("double")).alias("log_population"),
        F.log(F.col("population") / (F.col("aland") / 1e6)).alias("log_density"),
        F.log1p(F.col("awater") / 1e6).alias("log_water"),
        F.col("metro"),
    )
    data = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(feats)
    n = data.count()
    terms = PREDICTORS + ["intercept"]
    result = (
        "term string, coefficient double, std_error double, t_value double,"
        " p_value double, r2 double, n bigint"
    )
    if n <= len(terms):
        return spark.createDataFrame([(t, *[None] * 5, n) for t in terms], result)
    model = LinearRegression(solver="normal", regParam=0.0).fit(data)
    s = model.summary
    coefs = list(model.coefficients) + [model.intercept]
    rows = [
        (t, float(c), float(se), float(tv), float(pv), float(s.r2), int(n))
        for t, c, se, tv, pv in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)
    ]
    return spark.createDataFrame(rows, result)
