"""The nearest zone of points that lie in none.

Every point would have to be measured against every zone. Instead the square
tiles that hold such points are narrowed down from very large ones to small
ones: a tile takes over the zones its parent could not rule out, and drops
those that are farther from all of its points than another zone is from any.
Of the few zones left for a small tile, only the edges that can be nearest to
one of its points are kept, and each point is measured against those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.geometry import outer_bounds, ring_edges, usable_point, valid_rings
from quartier.operators.sizing import broadcast_if_small
from quartier.operators.spatial import DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL, locate_points
from quartier.session import materialize

METRES_PER_DEGREE = 111_195.0
# Zones at most this much farther than the nearest tie with it, in metres.
TIE_METRES = 0.001
# Small tiles per side of a tile, as powers of two, from the largest tiles down.
LEVELS = (14, 10, 7, 3, 0)
# Small tiles per side of those that locate points in zones: smaller ones leave fewer edges to measure.
FINER = 4
# Slack of the bounds, in degrees: well above rounding errors and ties.
SLACK = 1e-6


def _in_degrees(lon: Column, lat: Column) -> Column:
    # Places on the globe, whose tiles can be narrowed down; the rest meets every zone.
    return (lon >= -180) & (lon <= 180) & (lat >= 0) & (lat < 90)


def _candidates(tiles: DataFrame, zones: DataFrame, tile_size: float) -> DataFrame:
    """``_tx, _ty, zone_id`` of the zones that can be nearest to a point of each tile."""
    found = None
    for level in LEVELS:
        size = tile_size * 2 ** level
        at = tiles.select(F.shiftright("_tx", level).alias("tx"), F.shiftright("_ty", level).alias("ty")).distinct()
        if found is None:
            # At most a few hundred tiles of this size cover the globe.
            pairs = F.broadcast(at).crossJoin(zones)
        else:
            up = LEVELS[LEVELS.index(level) - 1] - level
            pairs = at.join(found, (F.shiftright("tx", up) == F.col("px")) & (F.shiftright("ty", up) == F.col("py")))
        x0, y0 = F.col("tx") * size, F.col("ty") * size
        x1, y1 = x0 + size, y0 + size
        # A degree of longitude is shortest at the tile's northern side.
        north, south = (F.greatest(F.cos(F.radians(y)), F.lit(0.0)) for y in (F.least(y1, F.lit(90.0)), y0))
        gap_x = F.greatest(F.lit(0.0), F.col("min_x") - x1, x0 - F.col("max_x"))
        gap_y = F.greatest(F.lit(0.0), F.col("min_y") - y1, y0 - F.col("max_y"))
        far_x = F.greatest(x1 - F.col("min_x"), F.col("max_x") - x0)
        far_y = F.greatest(y1 - F.col("min_y"), F.col("max_y") - y0)
        bound = F.min(F.hypot(far_x * south, far_y)).over(Window.partitionBy("tx", "ty"))
        found = materialize(pairs.withColumn("_bound", bound)
                            .filter(F.hypot(gap_x * north, gap_y) <= F.col("_bound") + SLACK)
                            .select(F.col("tx").alias("px"), F.col("ty").alias("py"), *zones.columns))
    return found.select(F.col("px").alias("_tx"), F.col("py").alias("_ty"), "zone_id")


def _degrees(edge: Column, lon: Column, lat: Column, wide: Column) -> Column:
    # From the point to the nearest place on the edge, where a degree of longitude is ``wide`` degrees of latitude.
    x, y = (edge["x1"] - lon) * wide, edge["y1"] - lat
    dx, dy = (edge["x2"] - edge["x1"]) * wide, edge["y2"] - edge["y1"]
    length = dx * dx + dy * dy
    t = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(x * dx + y * dy) / length))).otherwise(0.0)
    return F.hypot(x + t * dx, y + t * dy)


def _metres(edge: Column, lon: Column, lat: Column) -> Column:
    # In a plane around the point.
    return _degrees(edge, lon, lat, F.cos(F.radians(lat))) * METRES_PER_DEGREE


def edge_index(near: DataFrame, shapes: DataFrame, tile_size: float) -> DataFrame:
    """``_tx, _ty, _zones``: per tile the zones, with the edges that can be nearest to one of its points."""
    lon, lat = (F.col("_tx") + 0.5) * tile_size, (F.col("_ty") + 0.5) * tile_size
    # A degree of longitude is shortest at the tile's northern side.
    north, south = (F.greatest(F.cos(F.radians(F.least(y, F.lit(90.0)))), F.lit(0.0))
                    for y in ((F.col("_ty") + 1) * tile_size, F.col("_ty") * tile_size))
    # No point of the tile is farther from its centre.
    half = F.hypot(south, F.lit(1.0)) * tile_size / 2
    edges = (near.join(shapes.select("zone_id", "edges"), "zone_id").select("_tx", "_ty", "zone_id", F.explode("edges").alias("edge"))
             .withColumn("least", _degrees(F.col("edge"), lon, lat, north) - half)
             .withColumn("most", _degrees(F.col("edge"), lon, lat, south) + half))
    bounds = edges.groupBy("_tx", "_ty", "zone_id").agg(
        F.min("most").alias("most"), F.collect_list(F.struct("edge", "least")).alias("edges"))
    tiles = bounds.groupBy("_tx", "_ty").agg(F.min("most").alias("_most"), F.collect_list(F.struct("zone_id", "edges")).alias("_zones"))
    kept = F.transform("_zones", lambda z: F.struct(z["zone_id"].alias("zone_id"), F.transform(
        F.filter(z["edges"], lambda e: e["least"] <= F.col("_most") + SLACK), lambda e: e["edge"]).alias("edges")))
    return tiles.select("_tx", "_ty", F.filter(kept, lambda z: F.size(z["edges"]) > 0).alias("_zones"))


def nearest_zones(points: DataFrame, zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """``row_id, zone_id, metres``: the nearest zone of each point (``row_id, lon, lat``).

    The distance goes to the nearest edge of the zone, holes included; under
    a millimetre it is 0. Of zones equally near to within a millimetre, the
    smallest id wins. Zones with unusable rings take no part. Points with an
    infinite coordinate, and all points if there is no zone, get nulls.
    """
    shapes = (zones.filter(valid_rings("rings"))
              .select("zone_id", outer_bounds("rings").alias("b"), ring_edges("rings").alias("edges")))
    tile_size = tile_size / FINER
    lon, lat = F.col("lon"), F.col("lat")
    finite = (F.abs("lon") != float("inf")) & (F.abs("lat") != float("inf"))
    usual = finite & _in_degrees(lon, lat)
    keyed = (points.select("row_id", "lon", "lat")
             .withColumn("_tx", F.when(usual, F.floor(lon / tile_size)))
             .withColumn("_ty", F.when(usual, F.floor(lat / tile_size))))
    tiles = keyed.filter(usual).select("_tx", "_ty").distinct()
    near = _candidates(tiles, shapes.select("zone_id", "b.*"), tile_size)
    index = materialize(edge_index(near, shapes, tile_size))
    everywhere = shapes.agg(F.collect_list(F.struct("zone_id", "edges")).alias("_zones"))
    located = (keyed.filter(usual).join(broadcast_if_small(index), ["_tx", "_ty"], "left")
               .unionByName(keyed.filter(finite & ~usual).crossJoin(everywhere))
               .unionByName(keyed.filter(~finite), allowMissingColumns=True))
    reach = F.transform("_zones", lambda z: F.struct(
        z["zone_id"].alias("zone_id"),
        F.array_min(F.transform(z["edges"], lambda e: _metres(e, lon, lat))).alias("metres")))
    least = F.array_min(F.transform("_reach", lambda z: z["metres"]))
    # Structs order by their first field, the id.
    best = F.array_min(F.filter("_reach", lambda z: z["metres"] <= F.col("_least") + TIE_METRES))
    return (located.withColumn("_reach", reach).withColumn("_least", least).withColumn("_best", best)
            .select("row_id", F.col("_best.zone_id").alias("zone_id"),
                    F.when(F.col("_best.metres") < TIE_METRES, 0.0).otherwise(F.col("_best.metres")).alias("metres")))


def nearest_zone_join(incidents: DataFrame, zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """The nearest zone of every usable point that is strictly inside no zone."""
    outside = locate_points(incidents.select("row_id", "lon", "lat").filter(usable_point()), zones, tile_size)
    return nearest_zones(materialize(outside.filter(F.size("zone_ids") == 0).drop("zone_ids")), zones, tile_size)


# Reference SQL (DuckDB): every point outside all zones against every edge.
NEAREST_ZONE_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
outside AS (SELECT row_id, lon, lat, cos(radians(lat)) AS w FROM usable
            WHERE row_id NOT IN (SELECT row_id FROM membership) AND isfinite(lon) AND isfinite(lat)),
moved AS (SELECT o.row_id, e.zone_id, (e.x1 - lon) * w AS x, e.y1 - lat AS y, (e.x2 - e.x1) * w AS dx, e.y2 - e.y1 AS dy
          FROM outside o CROSS JOIN zone_edges e),
placed AS (SELECT *, CASE WHEN dx * dx + dy * dy > 0
                          THEN greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy))) ELSE 0 END AS t FROM moved),
reach AS (SELECT row_id, zone_id, min(sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2)) * 111195 AS metres
          FROM placed GROUP BY row_id, zone_id),
ranked AS (SELECT *, min(metres) OVER (PARTITION BY row_id) AS least FROM reach)
SELECT row_id, min(zone_id) AS zone_id,
       CASE WHEN arg_min(metres, zone_id) < 0.001 THEN 0 ELSE arg_min(metres, zone_id) END AS metres
FROM ranked WHERE metres <= least + 0.001 GROUP BY row_id
UNION ALL
SELECT row_id, NULL, NULL FROM usable WHERE NOT (isfinite(lon) AND isfinite(lat))
"""
