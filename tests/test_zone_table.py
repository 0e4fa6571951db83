"""Zone table load: validity, counts, bounds and key checks."""

from __future__ import annotations

import pytest

from quartier import jobs
from quartier.functions.geometry import outer_bounds, valid_rings
from quartier.schema import ZONES
from quartier.sources.tables import read_zones

GOOD = [[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [0.0, 0.0]]


def _load(spark, rows, scratch):
    path = f"{scratch}/zones.parquet"
    spark.createDataFrame(rows, ZONES).write.mode("overwrite").parquet(path)
    return read_zones(spark, path, check_keys=True)


def test_validity_rules(spark, scratch):
    nan = float("nan")
    rows = [(0, [GOOD], None),
            (1, [], None),
            (2, [[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]], None),
            (3, [[[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [0.0, 1.0]]], None),
            (4, [[[0.0, 0.0], [2.0, nan], [2.0, 1.0], [0.0, 0.0]]], None),
            (5, [[[0.0, 0.0, 1.0], [2.0, 0.0], [2.0, 1.0], [0.0, 0.0]]], None),
            (6, [GOOD, [[0.5, 0.2], [1.0, 0.2], [1.0, 0.4], [0.5, 0.2]]], None),
            (7, [GOOD, [[0.5, 0.2], [1.0, 0.2], [0.5, 0.2]]], None)]
    zones = _load(spark, rows, scratch)
    got = {r.zone_id: r.ok for r in zones.select("zone_id", valid_rings("rings").alias("ok")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False}
    box = zones.filter("zone_id = 6").select(outer_bounds("rings").alias("b")).first().b
    assert tuple(box) == (0.0, 0.0, 2.0, 1.0)


def test_table_load_job(spark, small_dir):
    rows = jobs.zone_table_load(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/hex_zones.parquet").count()
    for r in rows:
        assert r.valid and r.ring_count >= 1 and r.vertex_count >= 4 * r.ring_count
        assert r.min_lon < r.max_lon and r.min_lat < r.max_lat


def test_repeated_zone_id_fails(spark, scratch):
    zones = _load(spark, [(0, [GOOD], None), (0, [GOOD], None), (1, [GOOD], None)], scratch)
    with pytest.raises(Exception, match="zone_id repeated: 0"):
        zones.collect()


def test_null_zone_id_fails(spark, scratch):
    zones = _load(spark, [(None, [GOOD], None), (1, [GOOD], None)], scratch)
    with pytest.raises(Exception, match="null zone_id"):
        zones.collect()
