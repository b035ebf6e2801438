import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from metrospark.operators.spatial import points_in_polygons
from metrospark.sources.geojson import boundary_scan, geometry_parts

SQUARE_WITH_HOLE = json.dumps(
    {
        "type": "Polygon",
        "coordinates": [
            [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
            [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]],
        ],
    }
)
TWO_PARTS = json.dumps(
    {
        "type": "MultiPolygon",
        "coordinates": [
            [[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]],
            [[[12, 10], [13, 10], [12.5, 10.5], [13, 11], [12, 11], [12, 10]]],
        ],
    }
)


@pytest.fixture()
def regions(spark):
    b = spark.createDataFrame(
        [("1", "Square", SQUARE_WITH_HOLE), ("00002", "Pair", TWO_PARTS)],
        "geoid string, name string, geometry string",
    )
    return boundary_scan(b)


def test_boundary_scan_parts_and_bbox(regions):
    rows = {r["region_id"]: r for r in regions.collect()}
    assert set(rows) == {"00001", "00002"}
    sq = rows["00001"]
    assert len(sq["parts"]) == 1 and len(sq["parts"][0]) == 2
    assert (sq["min_x"], sq["min_y"], sq["max_x"], sq["max_y"]) == (0, 0, 4, 4)
    assert len(rows["00002"]["parts"]) == 2


@pytest.mark.parametrize("cell", [0.3, 1.0, 5.0])
def test_point_in_polygon_strict(spark, regions, cell):
    pts = spark.createDataFrame(
        [
            ("in", 3.0, 3.0), ("near_edge", 0.5, 1.0), ("hole", 1.5, 1.5), ("out", 5.0, 5.0),
            ("edge", 0.0, 2.0), ("vertex", 4.0, 4.0), ("hole_edge", 1.0, 1.5),
            ("part2", 12.2, 10.5), ("notch", 12.8, 10.5), ("nulls", None, None),
        ],
        "location_id string, lon double, lat double",
    )
    got = {(r["location_id"], r["region_id"]) for r in points_in_polygons(pts, regions, cell=cell).collect()}
    assert got == {("in", "00001"), ("near_edge", "00001"), ("part2", "00002")}


def _brute_force(points, polys):
    """Plain even-odd test with explicit boundary exclusion, one pair at a time."""
    out = set()
    for pid, x, y in points:
        for rid, parts in polys:
            for rings in parts:
                crossings, on_edge = 0, False
                for ring in rings:
                    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                            on_edge = True
                        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                            crossings += 1
                if crossings % 2 == 1 and not on_edge:
                    out.add((pid, rid))
    return out


def test_point_in_polygon_matches_brute_force_on_tables(spark, sf001):
    from metrospark.plans.attribution_jobs import point_in_polygon

    got = {(r["location_id"], r["region_id"]) for r in point_in_polygon(spark, sf001).collect()}
    coarse = {(r["location_id"], r["region_id"]) for r in point_in_polygon(spark, sf001, cell=2.0).collect()}
    assert got == coarse
    locs = spark.read.parquet(f"{sf001}/locations.parquet").filter("latitude is not null and longitude is not null")
    pts = [(r["id"], r["longitude"], r["latitude"]) for r in locs.collect()]
    b = spark.read.parquet(f"{sf001}/region_boundaries.parquet").collect()
    polys = []
    for r in b:
        g = json.loads(r["geometry"])
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        polys.append((r["geoid"].zfill(5), parts))
    assert got == _brute_force(pts, polys)


def _noisy_ring(cx, cy, r, n, seed, clockwise=False):
    rng = np.random.default_rng(seed)
    t = np.linspace(0, 2 * np.pi, n, endpoint=False)
    if clockwise:
        t = t[::-1]
    rad = r * (1 + 0.002 * rng.standard_normal(n))
    pts = [[round(cx + a * math.cos(b), 6), round(cy + a * math.sin(b), 6)] for a, b in zip(rad, t)]
    return pts + [pts[0]]
