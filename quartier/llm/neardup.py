"""Near-duplicate documents by similarity sketches.

A document is its set of five-word shingles; two documents are linked when
their sets' Jaccard similarity reaches a threshold, and a group is
everything that links connect.

* **Sketch.** Every shingle is hashed into one of the sketch's bins, and the
  bins keep their smallest value. Rounds of fresh hashes repeat this until
  no bin is empty (earlier rounds win); after as many rounds as there are
  bins, round ``k`` places all shingles in bin ``k`` instead, which
  guarantees that every bin fills. One round is enough for a long text, so
  the cost hardly depends on the number of bins, and the share of equal bins
  concentrates around the similarity.
* **Banding.** Equal runs of four bins make two texts meet in a bucket. With
  32 bands a pair at similarity 0.75 meets with probability over 0.99999.
* **Exact verification.** Every link is confirmed on the full sets.

Equal sets are one node from the start. In each bucket the members are first
compared with a few leaders, which connects most of a large group in one
step. What is left are groups that may still belong together. Sketches,
compared within buckets in blocks of bounded size, tell which groups come near
each other; the documents of such groups then meet once, again in blocks, and
are compared on their full sets. Both steps return no more links than join
groups, so no bucket is gathered in one task, no list of all pairs is made, and
no link between groups is lost to a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.operators.components import connected_components
from quartier.llm.corpus import stored, whole_text, with_ids
from quartier.llm.hashing import SEEDS, mixed, shingle_sets, text_chunks

BINS = 128
ROWS_PER_BAND = 4
# Orders in which a bucket's leader is chosen; more leaders connect more at once.
LEADER_ORDERS = 4
# Members compared with each other in one block: by sketch, and by their texts.
BLOCK = 1024
TEXT_BLOCK = 256
# A pair is confirmed on its full sets unless its sketches' share of equal
# bins is this far below the threshold (about four standard deviations).
SKETCH_MARGIN = 0.15

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: one hash per bin."""
    best = np.full(bins, _EMPTY)
    for r in range(2 * bins):
        h = mixed(items ^ SEEDS[r])
        value = (np.uint64(r) << np.uint64(56)) | (h >> np.uint64(8))
        if r < bins:
            np.minimum.at(best, (h % np.uint64(bins)).astype(np.int64), value)
        else:
            best[r - bins] = min(best[r - bins], value.min())
        if not (best == _EMPTY).any():
            break
    return mixed(best)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One bucket key per band of ``ROWS_PER_BAND`` coordinates."""
    bands = coordinates.reshape(-1, ROWS_PER_BAND)
    seeds = SEEDS[:ROWS_PER_BAND]
    return mixed((bands * seeds).sum(axis=1, dtype=np.uint64) + SEEDS[:len(bands)]).view(np.int64)


def _sketch_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                out = {k: [] for k in ("n_shingles", "set_a", "set_b", "bands", "bins")}
                for items in shingle_sets(data, offsets, size):
                    out["n_shingles"].append(len(items))
                    out["set_a"].append(int(items.sum(dtype=np.uint64).view(np.int64)))
                    out["set_b"].append(int(mixed(items ^ SEEDS[-1]).sum(dtype=np.uint64).view(np.int64)))
                    s = sketch(items) if len(items) else None
                    out["bands"].append(None if s is None else band_keys(s))
                    out["bins"].append(None if s is None else s.astype(np.uint8).tobytes())
                ids = batch.column("doc_id").slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(out["n_shingles"], pa.int64()), pa.array(out["set_a"], pa.int64()),
                     pa.array(out["set_b"], pa.int64()), pa.array(out["bands"], pa.list_(pa.int64())),
                     pa.array(out["bins"], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bins"])
    return rows


def _confirm(size: int, threshold: float):
    # Pairs whose full shingle sets reach the threshold, of rows holding both texts.
    percent = round(100 * threshold)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            right = text_chunks(batch.column("text_b"), 1)
            for i, (_, data, offsets) in enumerate(text_chunks(batch.column("text_a"), 1)):
                _, other, ends = next(right)
                a = next(iter(shingle_sets(data, offsets, size)))
                b = next(iter(shingle_sets(other, ends, size)))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return rows


def _links(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose texts reach the threshold."""
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(size, threshold), "a long, b long"))


def _alike(least: float):
    # Pairs with enough equal bins, of rows holding both sketches.
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS)
                        for k in ("bins_a", "bins_b"))
                near = (a == b).mean(axis=1) >= least
                yield batch.select(["a", "b"]).filter(pa.array(near))
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[tuple]]:
    """Rows of one block after another; rows come sorted by block."""
    block, at = [], None
    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in ("key", "i", "j")), strict=True)
        values = zip(*(batch.column(k).to_pylist() for k in columns), strict=True)
        for key, value in zip(keys, values, strict=True):
            if key != at:
                if len(block) > 1:
                    yield block
                block, at = [], key
            block.append(value)
    if len(block) > 1:
        yield block


def _joins(least: float, size: int | None = None, threshold: float = 0.0):
    """Links that join different groups within a block.

    By sketch alone they are pairs of groups that come near each other; with
    ``size``, pairs of documents confirmed on the full sets of their texts.
    """
    columns = ["part", "node", "component", "bins"] + ["text"] * (size is not None)
    percent = round(100 * threshold)

    def found(block: list[tuple]) -> Iterator[tuple[int, int]]:
        part, node, component = (np.array([r[k] for r in block], np.int64) for k in (0, 1, 2))
        bins = np.frombuffer(b"".join(r[3] for r in block), np.uint8).reshape(-1, BINS)
        group = component.copy()
        sets: dict[int, np.ndarray] = {}

        def items(i: int) -> np.ndarray:
            if i not in sets:
                _, data, offsets = next(text_chunks(pa.array([block[i][4]], pa.string())))
                sets[i] = next(iter(shingle_sets(data, offsets, size)))
            return sets[i]

        for i in range(len(block)):
            other = np.flatnonzero((group != group[i]) & ((part > part[i]) | (part[0] == part[-1]) & (node > node[i])))
            for j in other[(bins[other] == bins[i]).mean(axis=1) >= least].tolist():
                if group[i] == group[j]:
                    continue
                if size is None:
                    yield int(component[i]), int(component[j])
                else:
                    a, b = items(i), items(j)
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * both < percent * (len(a) + len(b) - both):
                        continue
                    yield int(node[i]), int(node[j])
                group[group == group[j]] = group[i]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, columns):
            a, b = zip(*links, strict=True) if (links := list(found(block))) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return rows


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """Deal the members of every key (``key, node, component``) out in blocks.

    Any two members of different groups meet in a block. Those of a key's
    largest group need not meet each other: they are dealt out once for every
    part of the rest, so a few texts beside a large group cost little more
    than reading the group.
    """
    sizes = (members.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"))
             .filter("top.n < n"))
    apart = F.col("n") > size
    keys = sizes.select(
        "key", F.when(apart, F.col("top.component")).alias("main"),
        F.ceil(F.when(apart, F.col("n") - F.col("top.n")).otherwise(F.col("n")) / size).cast("int").alias("rest"),
        F.when(apart, F.ceil(F.col("top.n") / size)).otherwise(0).cast("int").alias("mains"))
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    place = F.xxhash64("node")
    return (members.join(keys, "key")
            .withColumn("part", F.when(in_main, F.col("rest") + F.pmod(place, F.greatest("mains", F.lit(1))))
                        .otherwise(F.pmod(place, F.col("rest"))).cast("int"))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0), F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("mains")) - 1)))
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
            .drop("other", "main", "rest", "mains"))


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "part")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, size: int = 5) -> DataFrame:
    """Groups of near-duplicate documents, one row per row of ``docs``.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Words are split at ASCII white space and A-Z are lower-cased. Returns

    * ``doc_id``;
    * ``n_shingles`` (long): the size of the set; a text of fewer than
      ``size`` words has one element, an empty or null text none;
    * ``component_id`` (long): the smallest ``doc_id`` reachable over links;
    * ``kept`` (boolean): whether the row is that document.

    An empty text is linked with nothing. Rows that repeat a ``doc_id`` are
    one document: linked when any of their texts is. A row without
    ``doc_id`` is linked with nothing, has no ``component_id`` and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows = stored(docs.mapInArrow(
        _sketch_rows(size), "doc_id long, n_shingles long, set_a long, set_b long, "
                            "bands array<long>, bins binary"), "neardup-sketches")
    # One node for all documents with the same set: its smallest id.
    sets = stored(rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                       F.first("bins").alias("bins")), "neardup-sets")
    least = threshold - SKETCH_MARGIN

    # Compare the members of each bucket with its leaders.
    members = sets.select("node", F.explode("bands").alias("bucket"))
    order = F.xxhash64("node", F.pmod("bucket", F.lit(LEADER_ORDERS)))
    leaders = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("node", order).alias("lead"))
               .filter("n > 1").select("bucket", "lead"))
    pairs = (members.join(leaders, "bucket").filter("node != lead")
             .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())
    bins = lambda k: sets.select(F.col("node").alias(k), F.col("bins").alias(f"bins_{k}"))
    tested = stored(pairs.join(bins("a"), "a").join(bins("b"), "b").select("a", "b", "bins_a", "bins_b")
                    .mapInArrow(_alike(least), "a long, b long").distinct(), "neardup-pairs")
    texts = _texts(docs, tested)
    links = stored(_links(tested, texts, size, threshold), "neardup-links")
    groups = connected_components(links)

    # Which groups that share a bucket come near each other?
    grouped = stored(sets.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "bands", "bins"), "neardup-groups")
    members = grouped.select("node", "component", F.explode("bands").alias("key"))
    shared = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("low < high").select("key"))
    members = stored(members.join(shared, "key"), "neardup-buckets")
    sketches = grouped.select("node", "bins")
    near = stored(_by_block(_in_blocks(members, BLOCK).join(sketches, "node"))
                  .mapInArrow(_joins(least), "a long, b long").distinct(), "neardup-near")
    # Their documents meet once and are compared on the full sets.
    clusters = connected_components(near).select(F.col("node").alias("component"), F.col("component").alias("key"))
    members = stored(grouped.join(clusters, "component").select("key", "node", "component", "bins"), "neardup-open")
    texts = with_ids(docs, members.select("node")).distinct().withColumnRenamed("doc_id", "node")
    more = (_by_block(_in_blocks(members, TEXT_BLOCK).join(texts, "node"))
            .mapInArrow(_joins(least, size, threshold), "a long, b long"))
    groups = connected_components(links.union(stored(more, "neardup-links")))

    return (rows.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(sets.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of the documents in ``pairs``, each once."""
    nodes = pairs.select("a").union(pairs.select("b"))
    return stored(with_ids(docs, nodes).distinct(), "neardup-texts")
