"""Streaming jobs: results equal the batch jobs across stops, restarts and replays."""

from __future__ import annotations

import logging
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from quartier import jobs
from quartier.operators.labels import listed_categories
from quartier.operators.unusual_days import unusual_days
from quartier.sources.tables import Tables
from quartier.streaming import incidents as stream_jobs
from quartier.streaming import landing


def _split(df, column, parts, folder):
    """Write ``df`` as ``parts`` Parquet landings ordered by ``column``."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        path = os.path.join(folder, f"part-{i}")
        df.filter((F.col(column) >= lo) & (F.col(column) < lo + step)).coalesce(1) \
            .write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing_dir, upto):
    os.makedirs(landing_dir, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing_dir, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(path, name), target)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_zone_and_month_counts_survive_restarts(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    parts = _split(t.incidents(), "row_id", 3, os.path.join(scratch, "parts"))
    landing_dir = os.path.join(scratch, "landing")
    zones_out, months_out = os.path.join(scratch, "zones"), os.path.join(scratch, "months")
    for upto in (1, 2, 2, 3, 3):
        _land(parts, landing_dir, upto)
        stream = stream_jobs.incident_stream(spark, landing_dir, max_files_per_trigger=1)
        zone_counts = stream_jobs.stream_zone_counts(stream, t.zones(), zones_out)
        stream = stream_jobs.incident_stream(spark, landing_dir, max_files_per_trigger=1)
        month_counts = stream_jobs.stream_monthly_counts(stream, months_out)
    assert _rows(zone_counts) == _rows(jobs.zone_category_counts(spark, small_dir))
    batch_months = (t.incidents().filter("category IS NOT NULL AND event_date IS NOT NULL")
                    .groupBy("category", F.last_day("event_date").alias("month_end"))
                    .agg(F.count("*").alias("incidents")))
    assert _rows(month_counts) == _rows(batch_months)


def test_stream_heatmap_is_dense_and_equals_batch(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    parts = _split(t.incidents(), "row_id", 2, os.path.join(scratch, "parts"))
    landing_dir, out = os.path.join(scratch, "landing"), os.path.join(scratch, "heat")
    for upto in (1, 2):
        _land(parts, landing_dir, upto)
        stream = stream_jobs.incident_stream(spark, landing_dir, max_files_per_trigger=1)
        heat = stream_jobs.stream_zone_heatmap(stream, t.zones(), out)
        rows = heat.collect()
        cats = {r.category for r in rows}
        assert len(rows) == t.zones().count() * len(cats)
    batch = jobs.zone_heatmap(spark, small_dir)
    assert _rows(heat.select("zone_id", "category", "incidents")) == \
        _rows(batch.select("zone_id", "category", "incidents"))


def test_category_alerts_once_per_category(spark, small_dir, scratch, caplog):
    t = Tables(spark, small_dir)
    parts = _split(t.incidents(), "row_id", 3, os.path.join(scratch, "parts"))
    landing_dir, out = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    listed = listed_categories(t.labels())
    with caplog.at_level(logging.WARNING, logger="quartier.streaming.incidents"):
        for upto in (1, 2, 3, 3):
            _land(parts, landing_dir, upto)
            stream = stream_jobs.incident_stream(spark, landing_dir, max_files_per_trigger=1)
            result = stream_jobs.stream_category_alerts(stream, listed, out)
    drift = jobs.category_drift(spark, small_dir).filter("status = 'unlisted'")
    assert _rows(result) == _rows(drift.select("category", "first_row_id", "incidents"))
    alerted = [r.getMessage() for r in caplog.records if "unlisted category" in r.getMessage()]
    assert len(alerted) == result.count()


def test_unusual_days_are_raised_and_withdrawn(spark, small_dir, scratch, caplog):
    t = Tables(spark, small_dir)
    parts = _split(t.incidents(), "row_id", 3, os.path.join(scratch, "parts"))
    landing_dir, out = os.path.join(scratch, "landing"), os.path.join(scratch, "days")
    with caplog.at_level(logging.WARNING, logger="quartier.streaming.incidents"):
        for upto in (1, 3, 3):
            _land(parts, landing_dir, upto)
            stream = stream_jobs.incident_stream(spark, landing_dir, max_files_per_trigger=1)
            result = stream_jobs.stream_unusual_days(stream, out)
    daily = (t.incidents().filter("category IS NOT NULL AND event_date IS NOT NULL")
             .groupBy("category", "event_date").agg(F.count("*").alias("incidents")))
    assert _rows(result) == _rows(unusual_days(daily)) and result.count() > 0
    assert sum("alarms raised" in r.getMessage() for r in caplog.records) == 3
