"""metrospark: regional activity analytics as Spark DataFrame jobs.

The library turns archived class-by-region report tables, population estimates,
region boundaries and patent records into a region-by-year panel, and then
analyses that panel: shares, per-capita rates, concentration, rank mobility,
compound growth and shift-share.  A second family of jobs classifies patent
records, places their inventors inside region polygons and counts activity per
region with fractional weights.

Every operator takes and returns lazy DataFrames; only bounded values are collected to the
driver.  Sub-packages:

* ``functions`` - column expressions (name normalisation, code rules, rounding,
  array classification, map projection).
* ``sources`` - readers for the raw tables, HTML report pages, JSON API pages and
  GeoJSON boundaries, plus warehouse writers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - whole jobs taking ``(spark, data_dir)``.
* ``streaming`` - incremental and Structured Streaming variants of the ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
