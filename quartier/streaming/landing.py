"""Continuous ingest of landed CSV extract lines.

Landed extracts arrive as tables of raw lines (``line_id, file_name,
line_no, landed_at, raw``). The file source reads new landings in arrival
order and each micro-batch is parsed with the batch parser. An extract may be
spread over several micro-batches: headers are kept for its later lines, and
lines that arrive before their header wait and are parsed when it arrives.
Parsed rows and quarantined lines of micro-batch N
are written to ``lines/batch_id=N/outcome=…`` in overwrite mode, so a
replay after a stop rewrites the same folder: no line twice, none lost.
The checkpoint records which landings are done, so a restart resumes after
the last complete micro-batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from quartier import schema
from quartier.operators.sizing import broadcast_if_small
from quartier.sources import feed
from quartier.streaming.updates import FILES_PER_BATCH, UpdateLog, run_until_caught_up, source_pattern


def feed_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Raw extract lines from Parquet landings under ``path``, as a stream."""
    return (spark.readStream.schema(schema.FEED_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_pattern(path)))


def _of_files(lines: DataFrame, others: DataFrame, how: str = "left_semi") -> DataFrame:
    """Lines whose extract is (``left_anti``: is not) among those of ``others``."""
    return lines.join(broadcast_if_small(others.select("file_name").distinct()), "file_name", how)


def landing_ingest(stream: DataFrame, out_dir: str) -> DataFrame:
    """Parse every landed line once; return the incident table built so far."""
    lines_dir = f"{out_dir}/lines"
    headers = UpdateLog(f"{out_dir}/headers", ["file_name"], schema.FEED_LINES)
    waiting = UpdateLog(f"{out_dir}/waiting", ["line_id"], schema.FEED_LINES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            own = batch.filter(F.col("line_no") == 1)
            # Only what earlier micro-batches left counts, so a replay finds the same.
            earlier = headers.current(batch.sparkSession, before_batch=batch_id)
            continued = _of_files(_of_files(earlier, batch), own, "left_anti")
            arrived = _of_files(own, earlier, "left_anti")
            woken = _of_files(waiting.history(batch.sparkSession).filter(F.col("batch_id") < batch_id)
                              .drop("batch_id"), arrived)
            lines = batch.unionByName(continued).unionByName(woken)
            feed.write_outcomes(feed.parse_lines(lines), f"{lines_dir}/batch_id={batch_id}")
            headers.write(own, batch_id)
            waiting.write(_of_files(batch, own.unionByName(continued), "left_anti"), batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    return ingested(stream.sparkSession, lines_dir)


STORED = T.StructType(schema.PARSED_INCIDENTS.fields + [
    T.StructField("line_no", T.IntegerType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("outcome", T.StringType())])


def _stored(spark: SparkSession, lines_dir: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).option("basePath", lines_dir).parquet(lines_dir)
    except AnalysisException:
        # Nothing has landed yet.
        return spark.createDataFrame([], STORED)


def ingested(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Parsed incident rows of all micro-batches."""
    return (_stored(spark, lines_dir).filter(F.col("outcome") == "parsed")
            .select(*feed.PARSED_COLUMNS))


def quarantined(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Quarantined lines of all micro-batches, with reasons.

    A line that waited for its header counts as it was parsed in the end.
    """
    lines = _stored(spark, lines_dir)
    missing = F.coalesce(F.col("reason") == "no_header", F.lit(False))
    return (lines.filter(F.col("reason").isNotNull() & ~missing)
            .unionByName(lines.filter(missing).join(lines.filter(~missing).select("line_id"), "line_id", "left_anti"))
            .select("line_id", "file_name", "line_no", "reason"))
