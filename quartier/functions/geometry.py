"""Planar geometry expressions on ``[lon, lat]`` polygon rings.

Zones are polygons stored as ``array<array<array<double>>>``: closed rings
of ``[x, y]`` positions, outer ring first, holes after. Geometry is planar
in the stored units (degrees): x is longitude and y is latitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bounds of a usable point: latitude above and longitude below.
MIN_LAT = 45.0
MAX_LON = -70.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_point(lon: Column | str = "lon", lat: Column | str = "lat",
                 min_lat: float = MIN_LAT, max_lon: float = MAX_LON) -> Column:
    """True for a point that can go on the map.

    Both values present and not NaN, with ``lat > min_lat`` and
    ``lon < max_lon`` (both strict). Never null, so it can be negated.
    """
    lon, lat = _col(lon), _col(lat)
    ok = (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
          & (lat > F.lit(min_lat)) & (lon < F.lit(max_lon)))
    return F.coalesce(ok, F.lit(False))


def ring_edges(rings: Column | str = "rings") -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``."""
    rings = _col(rings)

    def edges_of(ring):
        idx = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))
        return F.filter(
            F.transform(idx, lambda i: F.struct(
                F.get(F.get(ring, i - 1), F.lit(0)).alias("x1"),
                F.get(F.get(ring, i - 1), F.lit(1)).alias("y1"),
                F.get(F.get(ring, i), F.lit(0)).alias("x2"),
                F.get(F.get(ring, i), F.lit(1)).alias("y2"))),
            lambda e: e["x2"].isNotNull())

    return F.flatten(F.transform(rings, edges_of))


def outer_bounds(rings: Column | str = "rings") -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` of the outer ring."""
    outer = F.get(_col(rings), F.lit(0))
    xs = F.transform(outer, lambda p: F.get(p, F.lit(0)))
    ys = F.transform(outer, lambda p: F.get(p, F.lit(1)))
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def _cross(e, x: Column, y: Column) -> Column:
    # Orientation of (x, y) against the edge: zero on its line, and positive
    # on the left of the edge's direction.
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def on_boundary(edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """True when the point lies on any edge (vertices included)."""
    edges, x, y = _col(edges), _col(x), _col(y)
    return F.exists(edges, lambda e: (
        (_cross(e, x, y) == 0)
        & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))))


def odd_crossings(edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """True when the ray from the point towards +x crosses an odd number of edges.

    Folds the crossing test over the edges with XOR, so no intermediate
    array is built.
    """
    edges, x, y = _col(edges), _col(x), _col(y)
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != (
        ((e["y1"] > y) != (e["y2"] > y))
        & (_cross(e, x, y) * F.signum(e["y2"] - e["y1"]) > 0)))


def strictly_inside(edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """Even-odd containment: inside the outer ring, outside every hole, on no edge."""
    return odd_crossings(edges, x, y) & ~on_boundary(edges, x, y)


def valid_rings(rings: Column | str = "rings") -> Column:
    """True when every ring is closed, has four or more positions and only
    ``[x, y]`` positions of non-null, non-NaN numbers."""
    rings = _col(rings)

    def good_position(p):
        return ((F.size(p) == 2)
                & F.forall(p, lambda v: v.isNotNull() & ~F.isnan(v)))

    def good_ring(r):
        return (r.isNotNull() & (F.size(r) >= 4)
                & F.forall(r, lambda p: p.isNotNull() & good_position(p))
                & (F.element_at(r, 1) == F.element_at(r, -1)))

    return F.coalesce(rings.isNotNull() & (F.size(rings) >= 1) & F.forall(rings, good_ring),
                      F.lit(False))
