"""Point-in-polygon join: hand-sized cases, a brute-force property and plan shape."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartier.operators import quality
from quartier.operators import zones as zones_ops
from quartier.sources.tables import Tables
from quartier.operators.sizing import broadcast_if_small, measured_size
from quartier.operators.spatial import (index_plan, locate_points, point_in_zone_join,
                                        zone_tiles)
from quartier.schema import ZONES


def square(x0, y0, x1, y1):
    return [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)],
            [float(x0), float(y1)], [float(x0), float(y0)]]


# Zone 0 is a square with a square hole, zone 1 its neighbour sharing an
# edge, zone 2 overlaps zone 1.
HAND_ZONES = [(0, [square(0, 0, 4, 4), square(1, 1, 2, 2)], None),
              (1, [square(4, 0, 8, 4)], None),
              (2, [square(6, 2, 10, 6)], None)]

HAND_POINTS = {
    (3, 3): [0],          # interior
    (0.5, 2): [0],        # ray runs along the hole's top edge
    (7, 3): [1, 2],       # overlap
    (4, 1): [],           # shared edge
    (3, 4): [],           # horizontal edge
    (0, 0): [],           # vertex
    (1.5, 1.5): [],       # in the hole
    (1, 1.5): [],         # on the hole's edge
    (20, 20): [],         # outside
}


def _zones(spark, rows):
    return spark.createDataFrame(rows, ZONES)


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "row_id long, lon double, lat double")


def test_hand_cases_all_tile_sizes(spark):
    zones = _zones(spark, HAND_ZONES)
    pts = list(HAND_POINTS)
    points = _points(spark, pts)
    for tile in (0.7, 1.0, 3.0, 100.0):
        for broadcast in (True, False):
            joined = point_in_zone_join(points, zones, tile, broadcast=broadcast).collect()
            got = {i: sorted(r.zone_id for r in joined if r.row_id == i) for i in range(len(pts))}
            assert got == {i: HAND_POINTS[p] for i, p in enumerate(pts)}, (tile, broadcast)
            located = {r.row_id: r.zone_ids for r in locate_points(points, zones, tile).collect()}
            assert located == {i: HAND_POINTS[p] for i, p in enumerate(pts)}


def test_null_and_nan_points_are_in_no_zone(spark):
    zones = _zones(spark, HAND_ZONES)
    points = spark.createDataFrame([(0, None, 3.0), (1, float("nan"), 3.0), (2, 3.0, None)],
                                   "row_id long, lon double, lat double")
    assert point_in_zone_join(points, zones, 1.0).count() == 0
    assert [r.zone_ids for r in locate_points(points, zones, 1.0).collect()] == [[], [], []]


def _inside(px, py, rings):
    """Exact even-odd test with rational arithmetic; boundary points are outside."""
    px, py = Fraction(px), Fraction(py)
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py):
                xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if px < xi:
                    crossings += 1
    return crossings % 2 == 1


def _hexagon(cx, cy):
    # Hexagon in units of 1/4 around a centre on a grid of quarters.
    offsets = [(2, 0), (1, 2), (-1, 2), (-2, 0), (-1, -2), (1, -2), (2, 0)]
    return [[(cx + dx) / 4, (cy + dy) / 4] for dx, dy in offsets]


coords = st.integers(min_value=-8, max_value=48)


@settings(max_examples=15, deadline=None)
@given(centres=st.lists(st.tuples(st.integers(0, 10), st.integers(0, 10)), min_size=1,
                        max_size=6, unique=True),
       pts=st.lists(st.tuples(coords, coords), min_size=1, max_size=40),
       tile=st.sampled_from([0.3, 1.0, 2.5]))
def test_matches_exact_brute_force(spark, centres, pts, tile):
    zones_rows = [(i, [_hexagon(4 * cx, 4 * cy)], None) for i, (cx, cy) in enumerate(centres)]
    # Points on a grid of eighths, so many fall on edges and vertices.
    points = [(x / 8, y / 8) for x, y in pts]
    zones = _zones(spark, zones_rows)
    got = sorted((r.row_id, r.zone_id) for r in
                 point_in_zone_join(_points(spark, points), zones, tile).collect())
    expected = sorted((i, z) for i, (x, y) in enumerate(points)
                      for z, rings, _ in zones_rows if _inside(x, y, rings))
    assert got == expected


def test_plan_is_broadcast_hash_join_without_python(spark, small_dir):
    t = Tables(spark, small_dir)
    counts = zones_ops.zone_category_counts(zones_ops.matched_rows(t.incidents(), t.zones()))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_tiles_cover_each_zone_box(spark):
    tiles = zone_tiles(_zones(spark, HAND_ZONES), 1.0)
    per_zone = {r.zone_id: r.n for r in tiles.groupBy("zone_id").agg(F.count("*").alias("n")).collect()}
    assert per_zone == {0: 25, 1: 25, 2: 25}
    whole = {(r.zone_id, r.tx, r.ty) for r in tiles.filter("whole").collect()}
    # Only tiles no edge meets are whole: the hole's edges touch every
    # tile of zone 0, and zone 2 keeps its four inner tiles.
    assert {(z, x, y) for z, x, y in whole if z == 2} == {(2, 7, 3), (2, 7, 4), (2, 8, 3), (2, 8, 4)}
    assert all(z != 0 for z, _, _ in whole)


def _polygon(n, cx=0.5, cy=0.5, r=0.4):
    # A regular polygon of n vertices, closed.
    ring = [[cx + r * math.cos(2 * math.pi * k / n), cy + r * math.sin(2 * math.pi * k / n)]
            for k in range(n)]
    return ring + [ring[0]]


def test_index_plan_bounds_tiles_and_edges(spark):
    small = _zones(spark, HAND_ZONES)
    assert index_plan(small, 1.0) == (1.0, True)
    # Too many tiles: larger ones are taken instead.
    size, fits = index_plan(small, 1.0, max_tiles=10)
    assert size > 1.0 and fits
    # One tile, but thousands of edges in it: the byte bound refuses it.
    dense = _zones(spark, [(0, [_polygon(4000)], None)])
    assert index_plan(dense, 10.0, max_tiles=1)[1]
    assert not index_plan(dense, 10.0, max_tiles=1, max_bytes=100_000)[1]


def test_refused_broadcast_is_binding_with_a_hot_point(spark):
    zones = _zones(spark, HAND_ZONES)
    pts = list(HAND_POINTS)
    points = _points(spark, pts + [pts[0]] * 3000)
    joined = point_in_zone_join(points, zones, 1.0, broadcast=False)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    rows = lambda df: Counter(map(tuple, df.select("row_id", "zone_id").collect()))
    assert rows(joined) == rows(point_in_zone_join(points, zones, 1.0, broadcast=True))


def test_unusable_and_very_large_zones_stop_nothing(spark):
    square = [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]
    zones = _zones(spark, [(0, [], None), (1, [[[1.0, 1.0]]], None), (2, None, None), (3, [square], None)])
    points = _points(spark, [(5, 5), (9.999, 0.001), (10, 5), (11, 5)])
    got = {r.row_id: r.zone_id for r in point_in_zone_join(points, zones).collect()}
    assert got == {0: 3, 1: 3}


def test_dense_polygon_matches_brute_force_both_strategies(spark):
    ring = _polygon(1500)
    zones = _zones(spark, [(7, [ring], None)])
    pts = [(0.05 * i + 0.01, 0.05 * j + 0.02) for i in range(21) for j in range(21)]
    expected = sorted(i for i, (x, y) in enumerate(pts) if _inside(x, y, [ring]))
    for broadcast in (True, False):
        got = sorted(r.row_id for r in
                     point_in_zone_join(_points(spark, pts), zones, 0.1,
                                        broadcast=broadcast).collect())
        assert got == expected and got


def test_broadcast_guard_measures_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, v string")
    rows, size = measured_size(df, 1000)
    assert rows == 50 and size >= 50 * 100
    assert measured_size(df, 10)[0] == 11
    assert broadcast_if_small(df, max_rows=1000, max_bytes=1000) is df
    assert broadcast_if_small(df, max_rows=10) is df
    hinted = broadcast_if_small(df, max_rows=1000)
    assert hinted is not df
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_district_mismatch_hand_cases(spark):
    # The hand zones and points moved into the service area (usable points only).
    dx, dy = -80.0, 50.0
    zones = _zones(spark, [(z, [[[x + dx, y + dy] for x, y in ring] for ring in rings], p)
                           for z, rings, p in HAND_ZONES])
    rows = [
        # zone 0: a tie between districts 2 and 1 goes to 1
        (1, 3.0, 3.0, 2), (2, 3.5, 3.5, 1),
        # zone 1 only: mostly district 5
        (3, 5.0, 1.0, 5), (4, 5.5, 1.0, 5), (5, 5.0, 1.5, 3), (6, 5.5, 1.5, None),
        # zones 1 and 2 (overlap); zone 2 otherwise district 9
        (7, 7.0, 3.0, 5), (8, 9.0, 5.0, 9), (9, 9.5, 5.0, 9),
        # on a shared edge: in no zone
        (10, 4.0, 1.0, 7),
    ]
    incidents = spark.createDataFrame(
        [(i, "c", None, None, d, x + dx, y + dy) for i, x, y, d in rows],
        "row_id long, category string, event_date date, shift string, district int, "
        "lon double, lat double")
    got = sorted(tuple(r) for r in quality.district_zone_mismatch(incidents, zones, 1.0).collect())
    assert got == [(1, 0, 2, 1, 0.5, 0.5), (5, 1, 3, 5, 0.25, 0.75),
                   (7, 2, 5, 9, 1 / 3, 2 / 3)]
