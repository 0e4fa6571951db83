"""Removing passages that stand earlier in the corpus, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or before it in the same one.

Comparing every such string of a large corpus with all others is avoided by
anchors. Of the short byte runs inside a string the one with the smallest hash
is its anchor, so equal strings have equal anchors wherever they stand.
Neighbouring strings mostly share their anchor, and the stretch they cover
together is one entry:

1. Stretches with equal contents are covered except for the first of them.
   Each task settles this among its own documents before anything is
   shuffled, so a passage that many documents share costs one entry a task.
2. Where equal anchors stand in different stretches, at the ends of repeated
   passages, their strings are compared one by one, by hash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.corpus import stored, whole_text, with_ids
from quartier.llm.hashing import SEEDS, mixed, powers, text_chunks

LENGTH = 100
ANCHOR = 32
# Entries a task settles among its own documents at a time.
HELD_ENTRIES = 2_000_000

_values = mixed(np.arange(1, 257, dtype=np.uint64) * SEEDS[7])
_ENTRY = "key long, content long, doc long, at long, span int, covered boolean"


class Hashes:
    """Hashes of any stretch of a byte array."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values[data] * up[:len(data)], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start])


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbouring hashes, the leftmost of equal ones."""
    value, at, have = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while have < width:
        step = min(have, width - have)
        later = value[step:] < value[:-step]
        at = np.where(later, at[step:], at[:-step])
        value = np.where(later, value[step:], value[:-step])
        have += step
    return at


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text, first and last string start of every stretch."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, k) for k in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = Hashes(data)
    place = np.arange(len(data) - ANCHOR + 1)
    runs = hashes.of(place, place + ANCHOR)
    anchor = _smallest(runs, LENGTH - ANCHOR + 1)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:len(anchor)]))
    if not len(start):
        return stretches(data[:0], offsets)
    cut = np.flatnonzero((np.diff(anchor[start]) != 0) | (np.diff(start) > 1)) + 1
    first, last = start[np.append(0, cut)], start[np.append(cut, len(start)) - 1]
    text = np.searchsorted(offsets, first, "right") - 1
    content = mixed(hashes.of(first, last + LENGTH) + (last - first).astype(np.uint64))
    return runs[anchor[first]], content, text, first - offsets[text], last - offsets[text]


def _settled(entries: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Of a task's equal entries the first; the others as covered stretches, joined where they touch.

    Entries that also have the same place come from repeated rows and count once.
    """
    key, content, doc, at, span = (np.concatenate(x) for x in zip(*entries, strict=True))
    order = np.lexsort((at, doc, content, key))
    later = np.zeros(len(order), bool)
    later[1:] = (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] = later[1:] & (doc[order][1:] == doc[order][:-1]) & (at[order][1:] == at[order][:-1])
    covered = np.zeros(len(order), bool)
    covered[order] = later & ~again
    repeated = np.zeros(len(order), bool)
    repeated[order] = again
    gone = np.flatnonzero(covered)
    gone = gone[np.lexsort((at[gone], doc[gone]))]
    fresh = np.ones(len(gone), bool)
    fresh[1:] = (doc[gone][1:] != doc[gone][:-1]) | (at[gone][1:] > (at + span)[gone][:-1] + LENGTH)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(gone))[:len(first)] - 1
    begin = at[gone[first]]
    length = (at + span)[gone[last]] - begin
    kept = np.flatnonzero(~covered & ~repeated)
    # Covered stretches are dealt out by place, not by what they repeat.
    spread = mixed(begin.view(np.uint64) ^ mixed(doc[gone[first]].view(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(key[kept], spread).view(np.int64)),
         pa.array(np.append(content[kept], np.zeros(len(first), np.uint64)).view(np.int64)),
         pa.array(np.append(doc[kept], doc[gone[first]])), pa.array(np.append(at[kept], begin)),
         pa.array(np.append(span[kept], length).astype(np.int32)),
         pa.array(np.append(np.zeros(len(kept), bool), np.ones(len(first), bool)))],
        ["key", "content", "doc", "at", "span", "covered"])


def _version(texts: list[bytes]) -> np.ndarray:
    # Tells texts with one id apart; the upper half of a place.
    return np.array([zlib.crc32(t) >> 1 for t in texts], np.int64) << 32


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        ids = batch.column("doc").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            key, content, text, first, last = stretches(data, offsets)
            version = _version([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            held.append((key, content, ids[row + text], version[text] + first, last - first))
            n += len(key)
            if n >= HELD_ENTRIES:
                yield _settled(held)
                held, n = [], 0
    if n:
        yield _settled(held)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Every string of the open stretches of a text.
    held, n = [], 0
    for batch in batches:
        for doc, text, places in zip(*(batch.column(k).to_pylist() for k in ("doc", "text", "places")), strict=True):
            raw = text.encode()
            version = int(_version([raw])[0])
            spans = [(p["at"] - version, p["span"]) for p in places if p["at"] >> 32 == version >> 32]
            if spans:
                start = np.unique(np.concatenate([np.arange(a, a + s + 1) for a, s in spans]))
                found = Hashes(np.frombuffer(raw, np.uint8)).of(start, start + LENGTH)
                held.append((found, mixed(found ^ SEEDS[9]), np.full(len(start), doc), version + start,
                             np.zeros(len(start), np.int64)))
                n += len(start)
            if n >= HELD_ENTRIES:
                yield _settled(held)
                held, n = [], 0
    if n:
        yield _settled(held)


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, places in zip(*(batch.column(k).to_pylist() for k in ("doc", "text", "places")), strict=True):
            raw = text.encode()
            version = int(_version([raw])[0])
            edge = np.zeros(len(raw) + 1, np.int64)
            for p in places or ():
                if p["at"] >> 32 == version >> 32:
                    edge[p["at"] - version] += 1
                    edge[p["at"] - version + p["span"] + LENGTH] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            out.append((None if doc == NO_ID else doc, len(raw), len(raw) - len(kept),
                        int((np.diff(np.append(0, gone.astype(np.int8))) == 1).sum()),
                        hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        columns = zip(*out, strict=True) if out else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


# Rows without an id come after all others.
NO_ID = (1 << 63) - 1


def _later(entries: DataFrame) -> DataFrame:
    """Add ``later``: an equal entry stands earlier; ``open``: its key has other contents too."""
    equal = Window.partitionBy("key", "content").orderBy("doc", "at")
    same_key = Window.partitionBy("key")
    return (entries.withColumn("later", F.rank().over(equal) > 1)
            .withColumn("open", F.min("content").over(same_key) < F.max("content").over(same_key)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every whole text what stands earlier in ``docs`` (``doc_id, text``).

    Texts are UTF-8 bytes (null: empty); matches never cross documents, and
    strings are judged on the input, not on what is left. Returns one row per
    row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept_sha256`` and ``kept``, the remaining bytes. Rows that
    repeat both id and text are one document and keep the same bytes; rows
    with one id and different texts are ordered by a checksum, and rows
    without an id come last. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), whole_text().alias("text"))
    entries = _later(docs.mapInArrow(_entries, _ENTRY))
    entries = stored(entries.filter("covered OR later OR open").select("doc", "at", "span",
                                                                       (F.col("covered") | F.col("later")).alias("gone")),
                     "repeats-entries")
    places = lambda rows: rows.groupBy("doc").agg(F.collect_list(F.struct("at", "span")).alias("places"))

    def holding(rows: DataFrame) -> DataFrame:
        named = docs.withColumnRenamed("doc", "doc_id")
        return with_ids(named, rows.select("doc")).withColumnRenamed("doc_id", "doc").join(places(rows), "doc")

    still_open = entries.filter("NOT gone")
    strings = _later(holding(still_open).mapInArrow(_strings, _ENTRY)).filter("covered OR later")
    gone = stored(entries.filter("gone").select("doc", "at", "span").union(strings.select("doc", "at", "span")),
                  "repeats-gone")
    untouched = with_ids(docs.withColumnRenamed("doc", "doc_id"), gone.select("doc"), "left_anti").select(
        F.col("doc_id").alias("doc"), "text", F.lit(None).cast("array<struct<at:bigint,span:int>>").alias("places"))
    return holding(gone).select("doc", "text", "places").union(untouched).mapInArrow(
        _remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
