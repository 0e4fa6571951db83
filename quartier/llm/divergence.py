"""How far the sources of a corpus differ in their choice of words.

Within a language every source has a smoothed share ``p`` for each term that
occurs in enough documents, in parts of ``SCALE``. The divergence of a source
from another one is the sum of ``(p - q)^2 / q`` over all terms; against its
language as a whole, the single summands tell which terms set it apart. All
arithmetic is on integers and exact.

The work is a cube: sources by sources by terms. A task owns one cell, a block
of sources against another one over a block of terms. It gets both blocks'
slices of the counts, which are copied to all cells that need them, lays them
out as a matrix and sums up its part of the divergences of all its pairs. The
parts are then added along the axis of the terms. No task holds a source's
whole vocabulary, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.corpus import stored, whole_text
from quartier.llm.hashing import text_chunks
from quartier.operators.sizing import broadcast_if_small

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Sources and terms on a side of a cell.
SOURCE_BLOCK = 64
TERM_BLOCK = 4096
# Bytes of text counted at a time.
CHUNK_BYTES = 4 << 20

# Terms are runs of letters A-Z, a-z and of all characters beyond ASCII.
_in_term = np.zeros(256, bool)
_in_term[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in one UTF-8 buffer, and the text each stands in."""
    inside = _in_term[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after)
    places = np.append(0, np.cumsum(ends + 1 - starts)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(_lower[data[inside]]))
    return found, np.searchsorted(offsets, starts, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
            found, text = terms(data, offsets)
            words = found.dictionary_encode()
            n = max(1, len(words.dictionary))
            # Occurrences per text and term, then per source and term.
            per_text, times = np.unique(text * n + words.indices.to_numpy(), return_counts=True)
            lang, source = (batch.column(c).slice(row, len(offsets) - 1).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
            keys, at = np.unique(group[per_text // n] * n + per_text % n, return_inverse=True)
            first = np.full(len(keys), len(group))
            np.minimum.at(first, at, per_text // n)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, at, times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(row, len(offsets) - 1).take(pa.array(first)) for c in ("lang", "source")]
                + [words.dictionary.take(pa.array(keys % n)), pa.array(counts), pa.array(np.bincount(at, minlength=len(keys)))],
                ["lang", "source", "term", "n", "documents"])


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, three digits at a time so that nothing overflows."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        share = share * 1000 + rest * 1000 // totals
        rest = rest * 1000 % totals
    return share + 1


def _cell(table: pa.Table, size: int) -> pa.Table:
    """Partial divergences of all pairs of sources in one cell, of blocks of ``size`` sources.

    Rows without a term name the sources of the cell and their totals.
    """
    lang, i, j = (table.column(c)[0].as_py() for c in ("lang", "i", "j"))
    place, total, count = (table.column(c).to_numpy() for c in ("place", "total", "n"))
    heads = table.column("term").is_null().to_numpy()
    sources, first = np.unique(place[heads], return_index=True)
    words = table.column("term").combine_chunks().filter(pa.array(~heads)).dictionary_encode()
    matrix = np.zeros((len(words.dictionary), len(sources)), np.int64)
    matrix[words.indices.to_numpy(), np.searchsorted(sources, place[~heads])] = count[~heads]
    p = shares(matrix, np.maximum(total[heads][first], 1))
    block, out = sources // size, {k: [] for k in ("place", "other", "value")}
    for k, source in enumerate(sources.tolist()):
        others = np.flatnonzero((sources != source) & ((block != block[k]) | (i == j)))
        q = p[:, others]
        out["place"] += [source] * len(others)
        out["other"] += sources[others].tolist()
        out["value"] += ((p[:, k:k + 1] - q) ** 2 // q).sum(axis=0).tolist()
    return pa.table({"lang": pa.array([lang] * len(out["place"]), pa.string()),
                     **{k: pa.array(v, pa.int64()) for k, v in out.items()},
                     "seen": pa.array([len(matrix)] * len(out["place"]), pa.int64())})


def _share(count: str, total: str) -> str:
    return f"(1 + CAST({count} + 1 AS DECIMAL(20)) * {SCALE} div {total})"


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text, lang, source``).

    Terms are runs of letters, with A-Z lower-cased; a language keeps those
    that stand in at least ``min_documents`` of its documents. Returns
    ``lang, source, part, item, value, rank``, where ``part`` is

    * ``pair``: ``item`` is each other source of the language and ``value``
      the divergence from it, 0 in a language without terms;
    * ``term``: ``item`` is one of the ``top_terms`` terms that the source uses
      more than its language does, ``value`` its summand.

    Ranks start at 1 with the largest value; of equal ones the smaller item
    comes first. Null texts, languages and sources are read as empty. Every
    row counts, also where rows repeat; other columns are ignored. A source
    whose texts hold no terms is compared like any other. An empty table and a
    language with a single source have no pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], whole_text().alias("text"))
    counts = (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    same = Window.partitionBy("lang", "term")
    kept = stored(counts.select(
        "lang", "source", "term", "n", F.sum("documents").over(same).alias("documents"), F.sum("n").over(same).alias("lang_n"),
        (F.row_number().over(same.orderBy("source")) == 1).cast("long").alias("new"))
        .filter(F.col("documents") >= min_documents).drop("documents"), "divergence-counts")

    # Every source with its place in the language, and what its shares are parts of.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
    lang = Window.partitionBy("lang")
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0)
    sources = stored(sources.select(
        "lang", "source", (F.row_number().over(lang.orderBy("source")) - 1).cast("long").alias("place"),
        F.count("*").over(lang).alias("sources"), F.sum("new").over(lang).alias("terms"),
        (F.col("n") + F.sum("new").over(lang)).alias("total"),
        (F.sum("n").over(lang) + F.sum("new").over(lang)).alias("lang_total")), "divergence-sources")
    known = broadcast_if_small(sources)
    rows = kept.join(known, ["lang", "source"])

    term = rows.selectExpr("lang", "source", "term AS item", f"{_share('n', 'total')} AS p",
                           f"{_share('lang_n', 'lang_total')} AS q").filter("p > q")
    term = _ranked(term.selectExpr("lang", "source", "'term' AS part", "item", "(p - q) * (p - q) div q AS value"))

    blocks = f"greatest(1, ceil(terms / {TERM_BLOCK}))"
    heads = sources.selectExpr("*", "CAST(NULL AS STRING) AS term", "0L AS n", f"explode(sequence(0, {blocks} - 1)) AS cell")
    slices = rows.selectExpr(*sources.columns, "term", "n", f"pmod(xxhash64(term), {blocks}) AS cell").unionByName(heads)
    own = f"place div {SOURCE_BLOCK}"
    cells = (slices.selectExpr("*", f"explode(sequence(0L, (sources - 1) div {SOURCE_BLOCK})) AS across")
             .selectExpr("lang", f"least({own}, across) AS i", f"greatest({own}, across) AS j", "cell", "place", "total", "term", "n"))
    size = SOURCE_BLOCK
    parts = (cells.groupBy("lang", "i", "j", "cell")
             .applyInArrow(lambda table: _cell(table, size), "lang string, place long, other long, value long, seen long")
             .groupBy("lang", "place", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    # Terms that no source of a pair's cells uses all add the same.
    other = broadcast_if_small(sources.selectExpr("lang", "place AS other", "source AS item", "total AS other_total"))
    pair = (parts.join(known, ["lang", "place"]).join(other, ["lang", "other"])
            .withColumns({"p": F.expr(_share("0", "greatest(total, 1)")), "q": F.expr(_share("0", "greatest(other_total, 1)"))})
            .selectExpr("lang", "source", "'pair' AS part", "item", "value + (terms - seen) * ((p - q) * (p - q) div q) AS value"))
    return _ranked(pair).unionByName(term.filter(F.col("rank") <= top_terms))
