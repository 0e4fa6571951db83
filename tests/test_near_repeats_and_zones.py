"""Near repeats, hot-spot areas, rates and completed maps on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from quartier import jobs
from quartier.operators import hotspots, rates
from quartier.schema import INCIDENTS, ZONES


def _square(x, y, hole=None):
    ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
    return [ring] if hole is None else [ring, hole]


def test_zones_are_neighbours_by_outer_edges_alone(spark):
    hole = [[0.2, 0.2], [0.4, 0.2], [0.4, 0.4], [0.2, 0.4], [0.2, 0.2]]
    # Zone 3 fills the hole of zone 0; zone 4 touches zone 1 in a corner only; zone 5 stands alone.
    zones = [(0, _square(0, 0, hole), 1.0), (1, _square(1, 0), 1.0), (2, _square(2, 0), None), (3, [hole[::-1]], 0.0),
             (4, _square(2, 1 + 1e-9), 5.0), (5, _square(9, 9), 5.0)]
    zones = spark.createDataFrame([(i, [[[float(v) for v in p] for p in r] for r in rings], pop) for i, rings, pop in zones], ZONES)
    assert {tuple(r) for r in hotspots.zone_neighbours(zones).collect()} == {(0, 1), (1, 0), (1, 2), (2, 1)}
    cells = spark.createDataFrame([(1, "a", 90), (2, "a", 80), (5, "a", 100), *[(i, "even", 3) for i in range(6)]],
                                  "zone_id long, category string, incidents long")
    rows = {(r.zone_id, r.category): r for r in hotspots.zone_hotspots(zones, cells, min_score=0.5).collect()}
    assert len(rows) == 12 and all(r.z_score is None and r.area_id is None for (_, c), r in rows.items() if c == "even")
    assert [rows[i, "a"].area_id for i in range(6)] == [None, 1, 1, None, None, 5]


def test_smoothed_rates_lie_between_own_and_overall_rate(spark, small_dir):
    rows = jobs.zone_risk_map(spark, small_dir).collect()
    for r in rows:
        assert (r.rate is None) == (r.smoothed_rate is None)
    zones = spark.createDataFrame([(i, None, p) for i, p in enumerate([10.0, 1000.0, None, float("nan"), 0.0, -5.0])], ZONES)
    cells = spark.createDataFrame([(0, "a", 5), (1, "a", 10), (2, "a", 7), (0, "b", 0)], "zone_id long, category string, incidents long")
    found = {(r.zone_id, r.category): r for r in rates.zone_risk(zones, cells).collect()}
    overall = 1000 * 15 / 1010
    assert overall < found[0, "a"].smoothed_rate < found[0, "a"].rate == 500
    assert found[1, "a"].rate == 10 < found[1, "a"].smoothed_rate < overall
    assert all(found[i, "a"].rate is None and found[i, "a"].smoothed_rate is None for i in (2, 3, 4, 5))
    assert found[2, "a"].incidents == 7 and found[1, "b"].smoothed_rate == 0


def test_completed_map_counts_every_row(spark, medium_dir):
    sums = {r[0]: r[1] for r in jobs.completed_zone_map(spark, medium_dir).groupBy("category").sum("incidents").collect()}
    totals = {r.category: r.incidents for r in jobs.category_counts(spark, medium_dir).collect()}
    assert sums and all(abs(totals[c] - n) < 1e-6 * totals[c] for c, n in sums.items())
