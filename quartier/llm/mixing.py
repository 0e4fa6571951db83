"""Mixing sources to target weights by apportioning equal blocks of words.

Sources get shares of the mix by weight. Blocks of equal size are handed out
by Sainte-Laguë's rule: each next block goes to the source with the highest
quotient ``target / (2 k + 1)``, ``k`` being the blocks it already has. A
source's blocks are handed to its shards by the same rule, so a large source
is selected in many tasks. Every shard then takes its first blocks in a
seeded order of its documents, going round again where the quota exceeds its
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.corpus import WORD, stored, whole_text
from quartier.operators.sizing import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
# Words in a block, and about how many a shard has.
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000


def apportion(parties: DataFrame, group: list[str], party: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the seats that Sainte-Laguë's rule gives each party.

    ``seats`` is the number to hand out in the party's group. Nearly all of
    them follow from the parties' shares; only the last few, about as many as
    there are parties, are compared by quotient. Ties go by party, in order.
    """
    whole = Window.partitionBy(*[F.col(c) for c in group], F.lit(0))
    n, s = F.col("_parties"), F.col(seats)
    share = F.col(weight) / F.col("_weights") * s
    rows = (parties.withColumn("_parties", F.count(F.when(F.col(weight) > 0, 1)).over(whole))
            .withColumn("_weights", F.sum(weight).over(whole))
            # With this divisor no more seats than there are would be given, ...
            .withColumn("_sure", F.when((F.col(weight) > 0) & (s > 2 * n), F.floor(share * s / (s + n) + 0.5))
                        .otherwise(F.lit(0)).cast("long"))
            # ... and with this one no fewer.
            .withColumn("_most", F.when(F.col(weight) > 0, F.when(s > 2 * n, F.floor(share * s / (s - n) + 0.5))
                                        .otherwise(s)).otherwise(F.lit(0)).cast("long"))
            .withColumn("_open", s - F.sum("_sure").over(whole)))
    order = Window.partitionBy(*[F.col(c) for c in group], F.lit(0)).orderBy(
        F.desc("_quotient"), *[F.asc_nulls_last(c) for c in party])
    named = F.struct(*group, *party)
    won = (rows.filter("_most > _sure")
           .withColumn("_k", F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)))
           .withColumn("_quotient", F.col(weight) / (2 * F.col("_k") + 1))
           .withColumn("_rank", F.row_number().over(order)).filter("_rank <= _open")
           .groupBy(named.alias("_party")).agg(F.count("*").alias("_won")))
    return (rows.join(won, named == F.col("_party"), "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_parties", "_weights", "_sure", "_most", "_open", "_party", "_won"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words the mix should take.

    Sources in order of their names (by code point, null last) weigh
    ``weights``, repeating, and share ``total`` times all words. None gets
    more than ``most`` times its size; what is over is shared again by
    weight. That is one level of words per weight, which every source
    reaches unless it is full before: sorted by the level at which they are
    full, running sums give it.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (number % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    order = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    zero = F.lit(0.0)
    level = ((F.sum("source_size").over(everything) * total - F.coalesce(F.sum(full).over(before), zero))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), zero)))
    return (sources.withColumn("_weight", weight).withColumn("_full_at", full / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"),
                                               F.struct("_full_at", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least(F.coalesce(F.col("_level") * F.col("_weight"), full), full))
            .drop("_weight", "_full_at", "_level"))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                most: float = 2.0, seed: int = 1) -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Reads ``doc_id, text, source`` of ``docs``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``; ``size``, its words
    (null or empty text: 0); ``source`` and ``source_size``; ``target`` of the
    source (see ``source_targets``); ``taken``, the words taken, repeats
    counted, never over ``most`` times the size. The documents on a quota's
    edge are taken in part. The same rows and ``seed`` give the same mix, in
    any order of rows; a null source is a source of its own.
    """
    sizes = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        count_words(whole_text()).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (source_targets(sources, weights, total, most)
               .withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS) + 1)
               .withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
                           .cast("long")))
    sources = stored(apportion(sources, [], ["source"], "target", "blocks")
                     .withColumnRenamed("quota", "source_blocks").drop("blocks")
                     .withColumnRenamed("source", "of_source"), "mix-sources")
    rows = (sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("shard", F.pmod("key", "shards")))
    shards = (rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                  F.first("source_blocks").alias("source_blocks")))
    shards = stored(apportion(shards, ["source"], ["shard"], "shard_size", "source_blocks")
                    .select(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"),
                            "shard_size", "quota"), "mix-shards")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("key"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    words = F.least(F.col("quota") * BLOCK_WORDS, F.floor(F.col("shard_size") * most))
    rounds = F.floor(words / F.col("shard_size"))
    rest = words - rounds * F.col("shard_size")
    again = F.greatest(F.lit(0), F.least("size", rest - (F.col("end") - F.col("size"))))
    return (rows.drop("of_source").withColumn("end", end)
            .join(broadcast_if_small(shards), F.col("source").eqNullSafe(F.col("of_source"))
                  & (F.col("shard") == F.col("of_shard")))
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, rounds * F.col("size") + again).otherwise(0).cast("long")
                    .alias("taken"), "source"))
