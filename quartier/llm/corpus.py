"""Helpers shared by the corpus operations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.session import shared_dir

# A word: characters other than space, tab, line feed, vertical tab, form
# feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Most ids to broadcast; a longer list is joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def run_dir(spark, label: str) -> str:
    """A new folder for one run's files under the session's shared folder."""
    return f"{shared_dir(spark)}/quartier/{label}/{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps read the written columns instead of repeating the work, and
    the files survive the loss of any executor.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``left_anti``: is not) in ``ids``.

    ``ids`` is broadcast when it is counted and has at most
    ``MAX_BROADCAST_IDS`` rows of eight bytes; beyond that both sides are
    shuffled. Rows without an id match nothing.
    """
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).distinct()
    small = wanted.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(wanted) if small else wanted.hint("merge"), "doc_id", how)
