"""From raw documents to token files, stage by stage.

Each stage takes what the one before it kept, and all but the last return the
columns of the documents. They decide about each row by itself, also where
rows share an id or have none. Stages are written as Parquet to the session's
shared folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.llm import decontaminate, jobs, mixing, neardup, quality
from quartier.llm.corpus import MAX_BROADCAST_IDS, stored, with_ids
from quartier.sources.tables import table_path


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every row; the given one moves to ``_given``.

    Ids that stand once are kept. Rows that share an id or have none are
    written with new ids above all others, so these stay the same whenever a
    task is run again. Stages can then decide about each row by itself.
    """
    docs = docs.withColumn("_given", F.col("doc_id"))
    shared = stored(docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select("doc_id"),
                    "pipeline-shared-ids")
    if shared.isEmpty():
        return docs
    top = F.greatest(F.lit(0), F.coalesce(docs.agg(F.max("doc_id")).scalar(), F.lit(0)))
    others = with_ids(docs, shared).select(*docs.columns).union(docs.filter("doc_id IS NULL"))
    renamed = stored(others.withColumn("doc_id", top + 1 + F.monotonically_increasing_id()), "pipeline-own-ids")
    single = with_ids(docs.filter("doc_id IS NOT NULL"), shared, "left_anti").select(*docs.columns)
    return single.union(renamed.select(*docs.columns))


def _given_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_given")).drop("_given")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    left = with_ids(docs, stored(ids.select("doc_id"), "pipeline-ids"), "left_anti")
    return _given_ids(left.select(*docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    docs = _with_own_ids(docs)
    return _without(docs, quality.judge_quality(docs).filter("NOT kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _with_own_ids(docs)
    return _without(docs, neardup.near_duplicates(docs).filter("NOT kept"))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    docs = _with_own_ids(docs)
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, decontaminate.benchmark_passages(docs, items))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target sizes: documents go, stay or stand twice.

    A document that the mix takes in part stays when at least half of it is
    taken.
    """
    docs = _with_own_ids(docs)
    copies = stored(mixing.mix_sources(docs).filter("size > 0").groupBy("doc_id")
                    .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_copies"))
                    .withColumnRenamed("doc_id", "_of"), "pipeline-copies")
    small = copies.count() <= MAX_BROADCAST_IDS
    mixed = (docs.join(F.broadcast(copies) if small else copies.hint("merge"), F.col("doc_id") == F.col("_of"))
             .filter("_copies > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    return _given_ids(mixed.select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents to token files; returns place, length and checksum of each."""
    return jobs.token_digests(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark passages", remove_benchmarks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
