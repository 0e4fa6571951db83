"""The forecast beats last year's counts, and learns from the past alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quartier import jobs
from quartier.operators import counts, forecast


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_accuracy_and_range(spark, small_dir, scale):
    tables = small_dir.replace("sf0.001", scale)
    rows = jobs.monthly_forecast(spark, tables).collect()
    past = [r for r in rows if r.incidents is not None]
    listed = {r.category for r in rows}
    assert len(listed) == 6 and len(past) == 72 and len(rows) == 144
    assert all(0 <= r.low <= r.expected <= r.high for r in rows)
    before = {(r.category, r.month_end): r.incidents for r in jobs.monthly_series(spark, tables).collect()}
    a_year_ago = lambda d: (d.replace(day=1, year=d.year - 1) + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
    naive = sum(abs(r.incidents - before.get((r.category, a_year_ago(r.month_end)), 0)) for r in past)
    assert all(r.incidents == before.get((r.category, r.month_end), 0) for r in past)
    assert sum(abs(r.expected - r.incidents) for r in past) <= naive
    assert sum(r.low <= r.incidents <= r.high for r in past) >= 0.6 * len(past)
    assert sum(r.high - r.low for r in past) <= 4 * naive


def _daily(spark, months, last_year=1):
    # Made up: a count of 20, and twice that in every July.
    rows = [(dt.date(2015 + m // 12, m % 12 + 1, 28), "a", None, (40 if m % 12 == 6 else 20) * (last_year if m >= months - 12 else 1))
            for m in range(months)]
    rows.append((dt.date(2015 + months // 12, months % 12 + 1, 1), "b", None, 1))
    return spark.createDataFrame(rows, "event_date date, category string, shift string, incidents long")


def test_past_is_judged_by_what_was_known_before(spark):
    listed = spark.createDataFrame([("a",), ("c",)], "category string")
    rows = {k: {(r.category, r.month_end): r for r in forecast.monthly_forecast(_daily(spark, 60, k), listed).collect()}
            for k in (1, 5)}
    for key, r in rows[1].items():
        if key[0] == "a" and r.incidents is not None:
            assert rows[5][key].expected == r.expected and r.expected == pytest.approx(r.incidents, rel=0.05)
            assert rows[5][key].incidents > rows[5][key].high
        elif key[0] == "c":
            assert (r.expected, r.low, r.high) == (0, 0, 0)
    july = dt.date(2020, 7, 31)
    assert rows[5]["a", july].expected > 3 * rows[1]["a", july].expected


def test_short_and_empty_tables(spark, small_dir):
    listed = spark.createDataFrame([("a",)], "category string")
    assert forecast.monthly_forecast(_daily(spark, 3), listed).count() == 24
    assert forecast.monthly_forecast(_daily(spark, 3).limit(0), listed).count() == 0
