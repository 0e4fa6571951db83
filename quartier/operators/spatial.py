"""Point-in-polygon location of incidents in zones.

Spark has no spatial join, and a bare containment predicate would plan a
nested-loop join. Instead every zone is registered in the square tiles its
bounding box touches, each point computes its one tile key, and an
equi-join on the key brings each point together with the few zones that
may hold it. The exact test then runs as array filters on that row:

* a point on any edge (outer ring or hole, vertices included) is in no zone;
* otherwise a ray towards +x crossing an odd number of edges of all the
  zone's rings puts the point inside the outer ring and outside every hole.

Because the tile index carries all candidate zones of a tile in one row,
each point meets exactly one index row: locating needs no shuffle of the
points and no de-duplication, and a point in two overlapping zones simply
gets two zone ids. The index is broadcast when its size is proven small;
otherwise both sides shuffle on the tile key and adaptive execution splits
hot tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.geometry import (odd_crossings, on_boundary, outer_bounds, ring_edges,
                                         strictly_inside, valid_rings)
from quartier.sqlref import USABLE_POINT

# Side of a square tile in coordinate units (degrees); about one zone wide
# for city-sized hexagons.
DEFAULT_TILE_SIZE = 0.005
# Edges per tile kept as plain columns, so the exact test of most points is
# generated code; a tile with more nearby edges tests the others as an array.
FLAT_EDGES = 4
# Broadcast the tile index only while it has at most this many tile rows
# and at most this many estimated bytes (a fixed size per tile row plus the
# nearby edges its crossed tiles carry); beyond either bound, both sides
# shuffle on the tile key.
MAX_BROADCAST_TILES = 500_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Upper estimates of a tile row's fixed columns and of one edge in a row.
TILE_ROW_BYTES = 256
EDGE_BYTES = 48
# How often the tile size may be doubled for large zones, and the tiles per
# zone to aim for when there are too many zones to broadcast.
TILE_DOUBLINGS = 20
TILES_PER_ZONE = 16


def _tile(v, tile_size: float):
    return F.floor(v / F.lit(tile_size))


def _zone_shapes(zones: DataFrame) -> DataFrame:
    # zone_id, outer bounding box and all edges of zones with a usable outer ring.
    return (zones.filter(valid_rings("rings"))
            .select("zone_id", outer_bounds("rings").alias("b"), ring_edges("rings").alias("edges"))
            .select("zone_id", "b.*", "edges")
            .filter(F.col("min_x").isNotNull() & F.col("max_y").isNotNull()
                    & ~F.isnan("min_x") & ~F.isnan("max_x")
                    & ~F.isnan("min_y") & ~F.isnan("max_y")))


def _touches_box(e, x0, y0, x1, y1):
    # True when the edge meets the closed box: their extents overlap and the
    # box's corners are not all strictly on one side of the edge's line
    # (separating-axis test for a segment and an axis-aligned box).
    overlap = ((F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1)
               & (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1))

    def side(cx, cy):
        return (e["x2"] - e["x1"]) * (cy - e["y1"]) - (cx - e["x1"]) * (e["y2"] - e["y1"])

    sides = [side(x0, y0), side(x1, y0), side(x0, y1), side(x1, y1)]
    all_left = sides[0] > 0
    all_right = sides[0] < 0
    for v in sides[1:]:
        all_left = all_left & (v > 0)
        all_right = all_right & (v < 0)
    return overlap & ~(all_left | all_right)


def index_plan(zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE,
               max_tiles: int = MAX_BROADCAST_TILES,
               max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[float, bool]:
    """The tile size for ``zones``, and whether their index is proven small enough to broadcast.

    ``tile_size`` is doubled until the zones' boxes touch few enough tiles,
    so a few very large zones cannot blow the index up. Tiles and the edges
    they may carry are bounded from the boxes alone, in one pass over the
    zones; the index itself is not built for it.
    """
    sizes = [tile_size * 2 ** k for k in range(TILE_DOUBLINGS)]

    def tiles(size):
        return ((_tile(F.col("max_x"), size) - _tile(F.col("min_x"), size) + 1)
                * (_tile(F.col("max_y"), size) - _tile(F.col("min_y"), size) + 1))

    sums = [F.coalesce(F.sum(n), F.lit(0)) for size in sizes
            for n in (tiles(size), tiles(size) * F.size("edges"))]
    count, *bounds = _zone_shapes(zones).agg(F.count(F.lit(1)), *sums).first()
    for size, n, edges in zip(sizes, bounds[::2], bounds[1::2]):
        if n <= max_tiles and n * TILE_ROW_BYTES + edges * EDGE_BYTES <= max_bytes:
            return size, True
    # Too many zones to broadcast: a few tiles for each on average.
    few = (size for size, n in zip(sizes, bounds[::2]) if n <= TILES_PER_ZONE * count)
    return next(few, sizes[-1]), False


def _joinable(index: DataFrame, small: bool) -> DataFrame:
    # A refused broadcast is binding: the planner's own estimate ignores how
    # much the index grows. A sort-merge join lets hot tiles be split.
    return F.broadcast(index) if small else index.hint("merge")


def zone_tiles(zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """One row per zone and tile of its bounding box that can hold its points.

    Columns ``tx, ty, zone_id, whole, min_x, min_y, max_x, max_y, edges``.
    A tile that no edge of the zone meets lies wholly inside or wholly
    outside it: outside tiles are dropped, inside tiles get ``whole = true``
    (every point of the tile is strictly inside, no test needed) and no
    edges. Tiles an edge meets keep the edges for the exact test. The tile
    box is widened by a millionth of a tile before the edge test, so
    rounding can only send a tile to the exact test, never skip it.
    """
    if tile_size <= 0:
        raise ValueError("tile_size must be positive")
    ts, margin = F.lit(tile_size), F.lit(tile_size * 1e-6)
    tiles = (_zone_shapes(zones)
             .withColumn("tx", F.explode(F.sequence(_tile(F.col("min_x"), tile_size),
                                                    _tile(F.col("max_x"), tile_size))))
             .withColumn("ty", F.explode(F.sequence(_tile(F.col("min_y"), tile_size),
                                                    _tile(F.col("max_y"), tile_size)))))
    x0, y0 = F.col("tx") * ts - margin, F.col("ty") * ts - margin
    x1, y1 = (F.col("tx") + 1) * ts + margin, (F.col("ty") + 1) * ts + margin
    crossed = F.exists("edges", lambda e: _touches_box(e, x0, y0, x1, y1))
    centre_in = strictly_inside("edges", (F.col("tx") + 0.5) * ts, (F.col("ty") + 0.5) * ts)
    # Only edges that overlap the tile's latitude band and reach its left
    # side can touch, or be crossed by the ray of, a point in the tile.
    near = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= y0)
                    & (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["x1"], e["x2"]) >= x0))
    classified = (tiles.withColumn("_crossed", crossed)
                  .filter(F.col("_crossed") | centre_in)
                  .withColumn("_near", F.when(F.col("_crossed"), near)))
    flat = [F.try_element_at("_near", F.lit(k + 1))[f].alias(f"e{k}_{f}")
            for k in range(FLAT_EDGES) for f in ("x1", "y1", "x2", "y2")]
    rest = F.when(F.size("_near") > FLAT_EDGES, F.slice("_near", FLAT_EDGES + 1, F.size("_near")))
    return classified.select("tx", "ty", "zone_id", (~F.col("_crossed")).alias("whole"),
                             "min_x", "min_y", "max_x", "max_y", *flat, rest.alias("edges"),
                             F.col("_near").alias("near"))


def _flat_test(x, y):
    # (on an edge, odd crossings) over the flat edge columns; a missing edge
    # (null) neither touches nor is crossed.
    on_edge, odd = F.lit(False), F.lit(False)
    for k in range(FLAT_EDGES):
        e = {f: F.col(f"e{k}_{f}") for f in ("x1", "y1", "x2", "y2")}
        cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
        touches = ((cross == 0)
                   & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                   & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
        crosses = ((e["y1"] > y) != (e["y2"] > y)) & (cross * F.signum(e["y2"] - e["y1"]) > 0)
        on_edge = on_edge | F.coalesce(touches, F.lit(False))
        odd = odd != F.coalesce(crosses, F.lit(False))
    return on_edge, odd


def _tile_contains(x, y):
    # Exact containment for a point joined to a tile row: whole tiles match,
    # else the box test, then the flat edges and any remaining edges.
    on_edge, odd = _flat_test(x, y)
    rest = F.col("edges")
    has_rest = rest.isNotNull()
    on_edge = on_edge | (has_rest & on_boundary(rest, x, y))
    odd = odd != (has_rest & odd_crossings(rest, x, y))
    in_box = ((x > F.col("min_x")) & (x < F.col("max_x"))
              & (y > F.col("min_y")) & (y < F.col("max_y")))
    return (F.when(F.col("whole"), F.lit(True))
            .when(in_box, odd & ~on_edge)
            .otherwise(F.lit(False)))


def _contains(whole, min_x, min_y, max_x, max_y, edges, x, y):
    # Whole tiles match at once; others need the box and then the edge test.
    # CASE WHEN fixes the order even after the optimizer moves the condition.
    in_box = (x > min_x) & (x < max_x) & (y > min_y) & (y < max_y)
    return (F.when(whole, F.lit(True))
            .when(in_box, strictly_inside(edges, x, y))
            .otherwise(F.lit(False)))


def zone_index(zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """One row per tile: ``tx, ty, candidates`` (zones whose box touches it).

    Each candidate is ``struct<zone_id, whole, min_x, min_y, max_x, max_y, near>``, with
    ``near`` the edges that matter for points of the tile.
    """
    return (zone_tiles(zones, tile_size).groupBy("tx", "ty")
            .agg(F.collect_list(F.struct("zone_id", "whole", "min_x", "min_y", "max_x", "max_y",
                                         "near")).alias("candidates")))


def _keyed(points: DataFrame, tile_size: float, lon: str, lat: str) -> DataFrame:
    x, y = F.col(lon), F.col(lat)
    valid = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return (points
            .withColumn("_tx", F.when(valid, _tile(x, tile_size)))
            .withColumn("_ty", F.when(valid, _tile(y, tile_size))))


def locate_points(points: DataFrame, zones: DataFrame,
                  tile_size: float = DEFAULT_TILE_SIZE,
                  lon: str = "lon", lat: str = "lat",
                  broadcast: bool | None = None) -> DataFrame:
    """Add ``zone_ids``: ascending ids of every zone strictly containing the point.

    Rows keep all their columns; a point in no zone, or with a null or NaN
    coordinate, gets an empty array. Callers choose which points are usable
    (see ``usable_point``) before locating them. ``broadcast`` forces the join strategy; by default the
    index is broadcast when ``index_plan`` proves it small.
    """
    tile_size, small = index_plan(zones, tile_size)
    index = _joinable(zone_index(zones, tile_size), small if broadcast is None else broadcast)
    x, y = F.col(lon), F.col(lat)
    keyed = _keyed(points, tile_size, lon, lat)
    joined = keyed.join(index, (keyed["_tx"] == index["tx"]) & (keyed["_ty"] == index["ty"]),
                        "left")
    inside = F.filter(F.coalesce(F.col("candidates"), F.array()), lambda c: _contains(
        c["whole"], c["min_x"], c["min_y"], c["max_x"], c["max_y"], c["near"], x, y))
    return (joined
            .withColumn("zone_ids", F.array_sort(F.transform(inside, lambda c: c["zone_id"])))
            .drop("_tx", "_ty", "tx", "ty", "candidates"))


def point_in_zone_join(points: DataFrame, zones: DataFrame,
                       tile_size: float = DEFAULT_TILE_SIZE, lon: str = "lon", lat: str = "lat",
                       broadcast: bool | None = None) -> DataFrame:
    """Inner spatial join: one row per point and zone strictly containing it.

    Points in no zone are dropped; a point in two zones gives two rows.
    Each point meets the zones registered in its tile: whole tiles match at
    once, and in the other tiles the bounding-box test runs first and only
    its survivors run the edge test.
    """
    tile_size, small = index_plan(zones, tile_size)
    tiles = _joinable(zone_tiles(zones, tile_size).drop("near"), small if broadcast is None else broadcast)
    x, y = F.col(lon), F.col(lat)
    keyed = _keyed(points, tile_size, lon, lat)
    joined = keyed.join(tiles, (keyed["_tx"] == tiles["tx"]) & (keyed["_ty"] == tiles["ty"]))
    inside = _tile_contains(x, y)
    return joined.filter(inside).drop(*[c for c in tiles.columns if c != "zone_id"], "_tx", "_ty")


def explode_zones(located: DataFrame) -> DataFrame:
    """One row per located point and zone id; points in no zone are dropped.

    ``explode_outer`` plus a null filter keeps the optimizer from inferring
    a second evaluation of the containment test ahead of the generator.
    """
    return (located.withColumn("zone_id", F.explode_outer("zone_ids"))
            .filter(F.col("zone_id").isNotNull())
            .drop("zone_ids"))


__all__ = ["DEFAULT_TILE_SIZE", "index_plan", "zone_tiles", "zone_index",
           "locate_points", "point_in_zone_join", "explode_zones",
           "on_boundary", "strictly_inside"]


# Reference SQL (DuckDB): common table expressions ending in ``matched``,
# the usable incident rows paired with every zone strictly containing them,
# by brute-force ray casting over every edge of every zone whose bounding
# box holds the point (no tiles).
ZONE_MEMBERSHIP_SQL = f"""
usable AS (SELECT * FROM crime_reports WHERE {USABLE_POINT}),
zone_rings AS (SELECT zone_id, unnest(rings) AS ring FROM hex_zones),
zone_edges AS (
    SELECT zone_id, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT zone_id, ring, unnest(range(1, len(ring))) AS i FROM zone_rings)
),
zone_boxes AS (
    SELECT zone_id,
           list_min([p[1] FOR p IN rings[1]]) AS min_x, list_max([p[1] FOR p IN rings[1]]) AS max_x,
           list_min([p[2] FOR p IN rings[1]]) AS min_y, list_max([p[2] FOR p IN rings[1]]) AS max_y
    FROM hex_zones
),
membership AS (
    SELECT u.row_id, b.zone_id
    FROM usable u
    JOIN zone_boxes b ON u.lon > b.min_x AND u.lon < b.max_x AND u.lat > b.min_y AND u.lat < b.max_y
    JOIN zone_edges e ON e.zone_id = b.zone_id
    GROUP BY u.row_id, b.zone_id
    HAVING NOT bool_or((e.x2 - e.x1) * (u.lat - e.y1) - (u.lon - e.x1) * (e.y2 - e.y1) = 0
                       AND u.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                       AND u.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
       AND sum(CASE WHEN (e.y1 > u.lat) <> (e.y2 > u.lat)
                     AND ((e.x2 - e.x1) * (u.lat - e.y1) - (u.lon - e.x1) * (e.y2 - e.y1))
                         * sign(e.y2 - e.y1) > 0 THEN 1 ELSE 0 END) % 2 = 1
),
matched AS (SELECT u.*, m.zone_id FROM usable u JOIN membership m USING (row_id))
"""

POINT_IN_ZONE_JOIN_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL}
SELECT row_id, zone_id, event_date, category, shift FROM matched
"""
