"""Averages, series and shares on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quartier.operators import counts, series, shifts
from quartier.schema import INCIDENTS

D = dt.date

# Per category: rows charted on the first day, extra rows on the last day,
# and the published monthly and weekly averages those totals give.
PUBLISHED = [
    ("Vol de véhicule à moteur", 12447, 6, 311.3, 73.3),
    ("Vol dans / sur véhicule à moteur", 24450, 14, 611.6, 143.9),
    ("Introduction", 30460, 11, 761.8, 179.2),
    ("Méfait", 20683, 21, 517.6, 121.8),
    ("Vols qualifiés", 4910, 2, 122.8, 28.9),
    ("Infractions entrainant la mort", 73, 0, 1.8, 0.4),
]


def _rows(spark, category, n, day, start_id, shift="jour"):
    return (spark.range(start_id, start_id + n)
            .select(F.col("id").alias("row_id"), F.lit(category).alias("category"),
                    F.lit(day).alias("event_date"), F.lit(shift).alias("shift"),
                    F.lit(None).cast("int").alias("district"),
                    F.lit(-73.5).alias("lon"), F.lit(45.5).alias("lat")))


def test_published_averages(spark):
    parts, next_id = [], 0
    for cat, charted, extra, _, _ in PUBLISHED:
        parts.append(_rows(spark, cat, charted, D(2015, 1, 1), next_id))
        next_id += charted
        parts.append(_rows(spark, cat, extra, D(2018, 4, 1), next_id))
        next_id += extra
    incidents = parts[0]
    for p in parts[1:]:
        incidents = incidents.unionByName(p)
    daily = counts.daily_counts(incidents)
    monthly = {r.category: (r.periods, r.average)
               for r in counts.period_average(daily, "month").collect()}
    weekly = {r.category: (r.periods, r.average)
              for r in counts.period_average(daily, "week").collect()}
    for cat, _, _, month_avg, week_avg in PUBLISHED:
        assert monthly[cat] == (40, month_avg)
        assert weekly[cat] == (170, week_avg)


def test_unknown_shift_leaves_the_share(spark):
    rows = [(i, "Méfait", D(2018, 1, 1), s, None, -73.5, 45.5)
            for i, s in enumerate(["jour", "jour", "jour", "soir", "inconnu", None])]
    shares = {r.shift: (r.incidents, r.share)
              for r in shifts.shift_share(counts.daily_counts(
                  spark.createDataFrame(rows, INCIDENTS))).collect()}
    assert shares == {"jour": (3, 75.0), "soir": (1, 25.0), "nuit": (0, 0.0)}


def test_monthly_series_fills_gaps(spark):
    rows = [(0, "Méfait", D(2018, 1, 10), "jour", None, None, None),
            (1, "Méfait", D(2018, 3, 31), "soir", None, None, None),
            (2, None, D(2018, 3, 31), "soir", None, None, None),
            (3, "Méfait", None, "soir", None, None, None)]
    daily = counts.daily_counts(spark.createDataFrame(rows, INCIDENTS))
    got = sorted((r.period_end, r.incidents) for r in series.time_series(daily, "month").collect())
    assert got == [(D(2018, 1, 31), 1), (D(2018, 2, 28), 0), (D(2018, 3, 31), 1)]


def test_month_series_drops_partial_month_and_week_series_keeps_it(spark):
    rows = [(0, "Méfait", D(2018, 3, 30), "jour", None, None, None),
            (1, "Méfait", D(2018, 4, 2), "jour", None, None, None),
            (2, "Méfait", D(2018, 4, 3), None, None, None, None)]
    daily = counts.daily_counts(spark.createDataFrame(rows, INCIDENTS))
    months = sorted((r.period_end, r.incidents) for r in series.time_series(daily, "month").collect())
    weeks = sorted((r.period_end, r.incidents) for r in series.time_series(daily, "week").collect())
    assert months == [(D(2018, 3, 31), 1)]
    assert weeks == [(D(2018, 4, 1), 1), (D(2018, 4, 8), 1)]


def test_bad_period_is_rejected(spark):
    rows = [(0, "Méfait", D(2018, 3, 30), "jour", None, None, None)]
    daily = counts.daily_counts(spark.createDataFrame(rows, INCIDENTS))
    with pytest.raises(ValueError):
        series.time_series(daily, "day")
