"""Streaming jobs over incident rows as they land.

Incident rows arrive as Parquet files in a folder; the file source picks up
new files in arrival order and records which ones it has read in the
checkpoint. Running results are stateful aggregations (Spark's state store,
also checkpointed), written through ``UpdateLog``. No watermark is set:
late rows, even years late, update the counts of their own month, and the
state stays small because it is keyed by zone, category or month.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartier import schema
from quartier.operators.spatial import DEFAULT_TILE_SIZE
from quartier.operators.unusual_days import unusual_days
from quartier.operators.zones import matched_rows, zone_heatmap
from quartier.streaming.updates import FILES_PER_BATCH, UpdateLog, run_until_caught_up, source_pattern

log = logging.getLogger(__name__)

ZONE_COUNTS = T.StructType([T.StructField("zone_id", T.LongType()),
                            T.StructField("category", T.StringType()),
                            T.StructField("incidents", T.LongType())])
MONTHLY_COUNTS = T.StructType([T.StructField("category", T.StringType()),
                               T.StructField("month_end", T.DateType()),
                               T.StructField("incidents", T.LongType())])
CATEGORY_ALERTS = T.StructType([T.StructField("category", T.StringType()),
                                T.StructField("first_row_id", T.LongType()),
                                T.StructField("incidents", T.LongType())])

DAILY_COUNTS = T.StructType([T.StructField("category", T.StringType()),
                             T.StructField("event_date", T.DateType()),
                             T.StructField("incidents", T.LongType())])
UNUSUAL_DAYS = T.StructType(DAILY_COUNTS.fields + [T.StructField("expected", T.DoubleType())])


def incident_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Incident rows from Parquet files landing under ``path``, as a stream."""
    return (spark.readStream.schema(schema.INCIDENTS).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_pattern(path)))


def _run(counts: DataFrame, sink: UpdateLog, checkpoint: str, on_batch=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        sink.write(batch, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    run_until_caught_up(writer, checkpoint)


def stream_zone_counts(stream: DataFrame, zones: DataFrame, out_dir: str,
                       tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Keep zone and category counts of located incidents up to date.

    Each arriving row is located against the static zone table (a
    stream-static join with the broadcast tile index) and counted in every
    zone holding it. Returns the current counts after all available rows.
    """
    counts = (matched_rows(stream, zones, tile_size)
              .groupBy("zone_id", "category")
              .agg(F.count(F.lit(1)).alias("incidents")))
    sink = UpdateLog(f"{out_dir}/updates", ["zone_id", "category"], ZONE_COUNTS)
    _run(counts, sink, f"{out_dir}/checkpoint")
    return sink.current(stream.sparkSession)


def stream_zone_heatmap(stream: DataFrame, zones: DataFrame, out_dir: str,
                        tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """The zone heat map over all rows streamed so far, dense over zones and categories.

    Brings the running zone and category counts up to date, then lays them
    over every zone and every category seen so far (0 where a cell has no
    row yet), so a live map always has a value for every cell.
    """
    return zone_heatmap(zones, stream_zone_counts(stream, zones, out_dir, tile_size))


def stream_monthly_counts(stream: DataFrame, out_dir: str) -> DataFrame:
    """Keep counts per category and calendar month up to date, late rows included."""
    counts = (stream.filter(F.col("category").isNotNull() & F.col("event_date").isNotNull())
              .groupBy("category", F.last_day("event_date").alias("month_end"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    sink = UpdateLog(f"{out_dir}/updates", ["category", "month_end"], MONTHLY_COUNTS)
    _run(counts, sink, f"{out_dir}/checkpoint")
    return sink.current(stream.sparkSession)


def stream_category_alerts(stream: DataFrame, listed: DataFrame, out_dir: str) -> DataFrame:
    """Track categories outside the listed ones and alert when one first appears.

    ``listed`` has a ``category`` column. Each micro-batch logs the alert
    rows of categories not seen in earlier micro-batches to
    ``out_dir/alerts`` (replays overwrite their own folder) and to the
    application log. Returns the current ``category, first_row_id,
    incidents`` of every unlisted category.
    """
    known = listed.select(F.col("category").alias("_listed")).distinct()
    unlisted = (stream.filter(F.col("category").isNotNull())
                .join(known, F.col("category") == F.col("_listed"), "left")
                .filter(F.col("_listed").isNull())
                .groupBy("category")
                .agg(F.min("row_id").alias("first_row_id"),
                     F.count(F.lit(1)).alias("incidents")))
    sink = UpdateLog(f"{out_dir}/updates", ["category"], CATEGORY_ALERTS)
    alerts = UpdateLog(f"{out_dir}/alerts", ["category"], CATEGORY_ALERTS)
    spark = stream.sparkSession

    def alert_new(batch: DataFrame, batch_id: int) -> None:
        seen = alerts.current(spark, before_batch=batch_id).select("category")
        new = batch.join(seen, "category", "left_anti")
        alerts.write(new, batch_id)
        for row in alerts.history(spark).filter(F.col("batch_id") == batch_id).collect():
            log.warning("new unlisted category %r first seen at row %s",
                        row["category"], row["first_row_id"])

    _run(unlisted, sink, f"{out_dir}/checkpoint", on_batch=alert_new)
    return sink.current(spark)


def stream_unusual_days(stream: DataFrame, out_dir: str, weeks: int = 8, min_score: float = 3,
                        min_pct: float = 20) -> DataFrame:
    """Raise an alarm for days with far more incidents than usual (see ``unusual_days``).

    After each micro-batch, all days are judged anew by the counts known by
    then, so a late row can raise an alarm or withdraw one. The alarms that
    stand are written to ``out_dir/alarms``, and changes are logged. A replay
    overwrites what the same micro-batch wrote. Returns the alarms that stand
    after all available rows.
    """
    counts = (stream.filter(F.col("category").isNotNull() & F.col("event_date").isNotNull())
              .groupBy("category", "event_date").agg(F.count(F.lit(1)).alias("incidents")))
    sink = UpdateLog(f"{out_dir}/updates", ["category", "event_date"], DAILY_COUNTS)
    alarms = UpdateLog(f"{out_dir}/alarms", ["category", "event_date"], UNUSUAL_DAYS)
    spark = stream.sparkSession

    def standing(daily: DataFrame) -> DataFrame:
        return unusual_days(daily, weeks, min_score, min_pct)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)
        alarms.write(standing(sink.current(spark, before_batch=batch_id + 1)), batch_id)
        history = alarms.history(spark)
        now, before = (history.filter(F.col("batch_id") == k).select("category", "event_date")
                       for k in (batch_id, batch_id - 1))
        log.warning("unusual days: %d alarms raised, %d withdrawn", now.subtract(before).count(),
                    before.subtract(now).count())

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(handle), f"{out_dir}/checkpoint")
    return standing(sink.current(spark))
