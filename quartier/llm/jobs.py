"""Corpus jobs over a folder of tables.

Each job takes a Spark session and the folder holding ``documents``,
``pages``, ``benchmark`` and ``labels`` (one Parquet dataset each), runs one
operation over the whole table and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.llm import (decontaminate, divergence, jaccard_join, mixing, neardup, privacy, quality, repeats, tokens,
                          toxicity, warc)
from quartier.sources.tables import table_path

# The tokenizer of the token files, and the id that closes a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per passage found."""
    return decontaminate.benchmark_passages(_table(spark, tables_dir, "documents"),
                                            _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts, and where it stands in the text.

    ``base_sha256`` is a digest of the pattern matches, ``spans`` lists these
    and the terms that disclose them.
    """
    base = list(privacy.PATTERNS)
    return privacy.personal_data(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(privacy.span_list(base), 256).alias("base_sha256"),
        privacy.span_list([*base, "term"]).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and whether it is the one kept."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def token_digests(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files and sum up each document read back from them."""
    files = tokens.write_token_files(docs, tokens.default_tokenizer(TOKENIZER), END_ID)
    return tokens.read_token_files(files).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files: place, length and checksum of each."""
    return token_digests(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth of the ids whose labels were not used.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's choice of words is from the others' and from its language's."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    return jaccard_join.jaccard_groups(_table(spark, tables_dir, "documents"))
