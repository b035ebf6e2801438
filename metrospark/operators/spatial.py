"""Point-in-polygon attribution as a grid-keyed equi-join.

A range-only join between points and polygons plans as a nested loop.  Here
the plane is cut into square cells of ``cell`` degrees:

* every polygon part is listed once per cell its bounding box touches (the
  *cover*), and its edges are grouped per horizontal band of the same height
  (an edge is listed in every band its y-range touches);
* every point falls in exactly one cell, so it meets each candidate part once
  and no pair is produced twice;
* the exact test runs last, on the candidate's band edges only: an even-odd
  count of crossings of a ray towards +x, with points on an edge or vertex
  rejected explicitly (the boundary is not inside, and neither is a hole).

Both joins are equi-joins that adaptive execution can broadcast or shuffle;
the work per candidate is the number of edges in one band of one polygon,
not the polygon's full vertex count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL = 0.25


def polygon_parts(regions: DataFrame) -> DataFrame:
    """region_id, part, rings and the part's bounding box."""
    parts = regions.select("region_id", F.posexplode("parts").alias("part", "rings"))
    v = F.flatten(F.col("rings"))
    return parts.select(
        "region_id",
        "part",
        "rings",
        F.array_min(F.transform(v, lambda p: p["x"])).alias("p_min_x"),
        F.array_min(F.transform(v, lambda p: p["y"])).alias("p_min_y"),
        F.array_max(F.transform(v, lambda p: p["x"])).alias("p_max_x"),
        F.array_max(F.transform(v, lambda p: p["y"])).alias("p_max_y"),
    )


def band_edges(parts: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """(region_id, part, band) -> edges of all rings of the part whose y-range
    touches the band."""
    rings = parts.select("region_id", "part", F.explode("rings").alias("ring"))
    n = F.size("ring")
    pairs = rings.select(
        "region_id",
        "part",
        F.explode(
            F.arrays_zip(
                F.slice("ring", F.lit(1), n - 1).alias("a"),
                F.slice("ring", F.lit(2), n - 1).alias("b"),
            )
        ).alias("e"),
    ).select(
        "region_id",
        "part",
        F.col("e.a.x").alias("x1"),
        F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"),
        F.col("e.b.y").alias("y2"),
    )
    lo = F.floor(F.least("y1", "y2") / F.lit(cell))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(cell))
    return (
        pairs.withColumn("band", F.explode(F.sequence(lo, hi)))
        .groupBy("region_id", "part", "band")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    )


def cover_cells(parts: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per (cell, part) for the cells a part's bounding box touches."""
    c = F.lit(cell)
    return (
        parts.select(
            "region_id",
            "part",
            "p_min_x",
            "p_min_y",
            "p_max_x",
            "p_max_y",
            F.explode(F.sequence(F.floor(F.col("p_min_x") / c), F.floor(F.col("p_max_x") / c))).alias(
                "cx"
            ),
        )
        .withColumn(
            "cy", F.explode(F.sequence(F.floor(F.col("p_min_y") / c), F.floor(F.col("p_max_y") / c)))
        )
    )


def _strictly_inside(px, py):
    """Even-odd ray test over ``edges`` with an explicit on-boundary check."""

    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return (
            (cross == 0)
            & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )

    n = F.aggregate("edges", F.lit(0), lambda acc, e: acc + crosses(e))
    return (F.pmod(n, F.lit(2)) == 1) & ~F.exists("edges", on_edge)


def points_in_polygons(
    points: DataFrame,
    regions: DataFrame,
    id_col: str = "location_id",
    x_col: str = "lon",
    y_col: str = "lat",
    cell: float = DEFAULT_CELL,
) -> DataFrame:
    """(id, region_id) for every point strictly inside a region polygon.

    ``regions`` has region_id and parts (see ``sources.geojson``).  Points
    with NULL coordinates never match.  A point inside overlapping regions
    yields one row per region."""
    parts = polygon_parts(regions)
    c = F.lit(cell)
    pts = points.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull()).select(
        F.col(id_col).alias("_pid"),
        F.col(x_col).cast("double").alias("_px"),
        F.col(y_col).cast("double").alias("_py"),
        F.floor(F.col(x_col) / c).alias("cx"),
        F.floor(F.col(y_col) / c).alias("cy"),
    )
    px, py = F.col("_px"), F.col("_py")
    candidates = (
        pts.join(cover_cells(parts, cell), ["cx", "cy"])
        .filter(
            px.between(F.col("p_min_x"), F.col("p_max_x"))
            & py.between(F.col("p_min_y"), F.col("p_max_y"))
        )
        .select("_pid", "_px", "_py", "region_id", "part", F.col("cy").alias("band"))
    )
    hits = candidates.join(band_edges(parts, cell), ["region_id", "part", "band"]).filter(
        _strictly_inside(px, py)
    )
    return hits.select(F.col("_pid").alias(id_col), "region_id").distinct()
