"""Exactly-once sinks for streaming results, written through ``foreachBatch``.

A stateful streaming aggregation in ``update`` mode emits, per
micro-batch, the keys whose running value changed. ``UpdateLog`` writes
each micro-batch to its own folder ``batch_id=N`` in overwrite mode. When a
micro-batch is replayed after a failure, Spark recomputes it from the same
offsets and the same state version, and the replay overwrites that folder:
nothing is counted twice and nothing is lost. The current value of a key is
its row from the latest micro-batch that touched it.

The log grows by the number of keys updated per micro-batch; running
counts over zones, categories and months touch few keys per micro-batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Landed files a micro-batch takes at most, so that a first run works through
# its backlog in steps.
FILES_PER_BATCH = 1000


class UpdateLog:
    """Per-micro-batch updates of keyed streaming results under ``path``."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's updates; a replay overwrites the same folder."""
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            self.batch_path(batch_id))

    def history(self, spark: SparkSession) -> DataFrame:
        """All logged updates with their ``batch_id``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], full)

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The latest value of every key (optionally as of before ``before_batch``)."""
        log = self.history(spark)
        if before_batch is not None:
            log = log.filter(F.col("batch_id") < before_batch)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])


def source_pattern(path: str) -> str:
    """A glob matching exactly ``path``, be it a folder of landings or one file.

    The streaming file source requires its base path to be a folder unless
    the path is a glob; a one-character class on the last character makes
    a glob that still matches only ``path``. A path that already is a glob
    is kept.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_until_caught_up(query_writer, checkpoint: str):
    """Start a stream that processes everything available, then stops.

    Progress is recorded in ``checkpoint``: a rerun resumes after the last
    committed micro-batch.
    """
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
