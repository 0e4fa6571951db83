"""Nearest zones, overlapping zones and zones from GeoJSON files, on small made-up zones."""

from __future__ import annotations

import json
import math

import pytest

from quartier import jobs
from quartier.functions.geometry import ring_edges
from quartier.operators.nearest import METRES_PER_DEGREE, edge_index, nearest_zones
from quartier.schema import INCIDENTS, ZONES
from quartier.sources.geojson import read_geojson_zones


def _box(x0, y0, x1, y1, way=1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]][::way]


def _zones(spark, rings):
    return spark.createDataFrame([(i, [[[float(v) for v in p] for p in r] for r in rs], 1.0) for i, rs in rings], ZONES)


def _brute(lon, lat, zones):
    def reach(rings):
        best, wide = math.inf, math.cos(math.radians(lat))
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                x, y, dx, dy = (x1 - lon) * wide, y1 - lat, (x2 - x1) * wide, y2 - y1
                t = max(0, min(1, -(x * dx + y * dy) / (dx * dx + dy * dy)))
                best = min(best, math.hypot(x + t * dx, y + t * dy) * METRES_PER_DEGREE)
        return best
    return {i: reach(rings) for i, rings in zones}


def test_nearest_zone_at_any_distance(spark):
    rings = [(i, [_box(-74 + 0.01 * (i % 7), 45.4 + 0.01 * (i // 7), -73.993 + 0.01 * (i % 7), 45.407 + 0.01 * (i // 7))])
             for i in range(49)]
    rings.append((60, [_box(-90, 60, -80, 61), _box(-88, 60.2, -87, 60.8)]))
    inf = math.inf
    points = [(-73.9915, 45.4085), (-73.9, 45.3), (-75, 46.2), (-87.5, 60.5), (-179.9, 89.9), (-500.0, 95.0), (-71, 45.1),
              (-73.993, 45.4035), (-inf, 46.0), (-74.0, inf), (-84.0, 52.9)]
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "row_id long, lon double, lat double")
    found = {r.row_id: r for r in nearest_zones(table, _zones(spark, rings + [(-5, [_box(-71, 45, -70, 46)[:2]])])).collect()}
    assert len(found) == len(points)
    for i, (lon, lat) in enumerate(points):
        if math.isinf(lon) or math.isinf(lat):
            assert (found[i].zone_id, found[i].metres) == (None, None)
            continue
        reach = _brute(lon, lat, rings)
        assert found[i].zone_id == min(z for z, m in reach.items() if m <= min(reach.values()) + 0.001)
        assert found[i].metres == pytest.approx(reach[found[i].zone_id], rel=1e-9, abs=1e-3)
    assert found[7].metres == 0
    assert [tuple(r)[1:] for r in nearest_zones(table.limit(1), _zones(spark, []) ).collect()] == [(None, None)]


def test_points_meet_only_the_edges_that_can_be_nearest(spark):
    turn = [2 * math.pi * k / 720 for k in range(720)]
    rings = [(i, [[[x + 0.05 * math.cos(a), 45.5 + 0.05 * math.sin(a)] for a in turn + turn[:1]]]) for i, x in enumerate((-74.0, -73.88))]
    points = [(-74.06 + 0.013 * i, 45.43 + 0.011 * j) for i in range(20) for j in range(14)]
    zones = _zones(spark, rings)
    found = nearest_zones(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "row_id long, lon double, lat double"), zones)
    for r in found.collect():
        reach = _brute(*points[r.row_id], rings)
        assert r.zone_id == min(z for z, m in reach.items() if m <= min(reach.values()) + 0.001)
        assert r.metres == pytest.approx(reach[r.zone_id], rel=1e-9, abs=1e-3)
    # A tile a little west of the first zone.
    near = spark.createDataFrame([(-59250, 36400, i) for i in (0, 1)], "_tx long, _ty long, zone_id long")
    shapes = zones.select("zone_id", ring_edges("rings").alias("edges"))
    (tile,) = edge_index(near, shapes, 0.00125).collect()
    assert [z.zone_id for z in tile._zones] == [0] and 0 < len(tile._zones[0].edges) < 100


def test_overlaps_explain_points_in_several_zones(spark, medium_dir):
    pairs = {(r.zone_id, r.other_zone_id) for r in jobs.zone_overlaps(spark, medium_dir).collect()}
    sets = jobs.multi_zone_points(spark, medium_dir).select("zone_ids").distinct().collect()
    assert sets and all((a, b) in pairs for r in sets for a in r.zone_ids for b in r.zone_ids if a < b)


def _feature(rings, **more):
    return {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": rings}, "properties": {"POP": 5}} | more


def test_features_are_numbered_by_their_place_in_the_file(spark, tmp_path):
    boxes = [[_box(i, 0, i + 1, 1)] for i in range(40)]
    (tmp_path / "lines").mkdir()
    for name in ("a", "b"):
        (tmp_path / "lines" / f"{name}.json").write_text("\n".join(json.dumps(_feature(b)) for b in boxes))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_geojson_zones(spark, str(tmp_path / "lines"), one_per_line=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 80 and all(r.rings == boxes[r.zone_id] and r.pop == 5 for r in rows)
    (tmp_path / "whole.json").write_text(json.dumps(
        {"type": "FeatureCollection", "features": [_feature(boxes[0]), _feature(boxes[1], id=7, properties=None)]}, indent=1))
    assert [tuple(r)[1:] for r in read_geojson_zones(spark, str(tmp_path / "whole.json")).collect()] == [
        (0, boxes[0], 5.0), (7, boxes[1], None)]


@pytest.mark.parametrize("features, message", [
    ([_feature([], id="3"), _feature([], id=3)], "repeated"), ([_feature([]), _feature([], id=0)], "repeated"),
    ([_feature([], id="north")], "null zone_id"),
    ([_feature([], geometry={"type": "Point", "coordinates": []})], "not a polygon")])
def test_unusable_zone_files_fail(spark, tmp_path, features, message):
    (tmp_path / "zones.json").write_text(json.dumps({"type": "FeatureCollection", "features": features}))
    with pytest.raises(Exception, match=message):
        read_geojson_zones(spark, str(tmp_path / "zones.json")).collect()
