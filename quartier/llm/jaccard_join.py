"""Groups of documents whose word n-grams overlap, by an exact join in metric space.

The Jaccard distance, one less the share of common elements, is a metric. If
two documents lie within ``t`` of each other and the first is nearest to pivot
``p`` of several pivots, then the second is at most ``2 t`` further from ``p``
than from its own nearest pivot. So every pivot takes the documents of its
Voronoi region and those in that window around it, and each region can be
joined on its own without losing a link.

* **First regions.** Most documents of a corpus share nothing, so they are all
  equally far from any pivot. The elements are therefore first dealt out in
  more segments than two linked sets can differ in: at least one segment of
  theirs is equal. Documents with an equal segment meet, and those that meet the
  same pivot form a region.
* **Stars.** What lies within ``t`` of a pivot is linked through it and needs no
  comparison of its own; only documents that another group's member can reach
  stay in the region.
* **Recursion.** A region that still holds several groups is joined in one task
  if it is small, or split by further pivots. One that pivots cannot split is
  dealt out in blocks, of which any two meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.operators.components import connected_components
from quartier.llm.corpus import stored, whole_text, with_ids
from quartier.llm.hashing import SEEDS, mixed, shingle_sets, text_chunks

# Documents that one task compares with each other, and elements of their sets.
LEAF = 4096
LEAF_ELEMENTS = 1_000_000
PIVOTS = 3
# A part of a region with more than this share of it counts as not split.
SPLIT = 0.75
# Allowance for rounding when distances are compared.
ROUNDING = 1e-9


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """``(least size, segments, spare segments)`` per class of set sizes.

    Linked sets lie in the same class or in neighbouring ones. The segments
    exceed by the spare ones what two linked sets of a class can differ in.
    """
    least, out = 1, []
    while least <= largest:
        after = max(least + 3, least * 7 // 5, least * 100 // percent + 2)
        apart = 2 * (100 - percent) * (after - 1) // (100 + percent)
        spare = 2 + apart // 4 if apart else 1
        out.append((least, apart + spare, spare))
        least = after
    return out


def class_keys(items: np.ndarray, percent: int, classes: list[tuple[int, int, int]]) -> list[tuple[int, np.ndarray]]:
    """Keys of a set's segments in one or two size classes, each with a number.

    Linked sets that are not equal have, in one class, at least as many keys
    in common as the larger of their numbers, and at least one.
    """
    own = next(k for k in range(len(classes) - 1, -1, -1) if classes[k][0] <= len(items))
    found = []
    for k in (own, own + 1):
        if k > own and (k == len(classes) or 100 * len(items) < percent * classes[k][0]):
            break
        _, segments, spare = classes[k]
        keys = []
        if segments == 1:
            continue
        segment = (items % np.uint64(segments)).astype(np.int32)
        order = np.argsort(segment, kind="stable")
        placed = segment[order]
        first = np.append(0, np.flatnonzero(np.diff(placed)) + 1)
        used = placed[first]
        content = np.add.reduceat(mixed(items[order] ^ SEEDS[0]), first)
        keys.append(mixed(content + used.astype(np.uint64) * SEEDS[1] + np.uint64(k) * SEEDS[2]))
        # Sets that are equal in empty segments alone share so many of those.
        if segments - len(used) >= spare:
            empty = np.setdiff1d(np.arange(segments), used)
            keys.append(np.array([hash((k, *c)) % (1 << 63) for c in combinations(empty.tolist(), spare)], np.uint64))
        # As many segments as the spare ones are equal, but those may include every empty one.
        found.append((max(1, spare - segments + len(used)), np.concatenate(keys)))
    return found


def segment_keys(items: np.ndarray, percent: int, classes: list[tuple[int, int, int]]) -> np.ndarray:
    """Keys of a set's segments in all its size classes; linked sets that are not equal have one in common."""
    return np.concatenate([np.empty(0, np.uint64), *(keys for _, keys in class_keys(items, percent, classes))])


def _set_rows(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 1000)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                n, a, b, keys = [], [], [], ([], [], [], [])
                for items in shingle_sets(data, offsets, size):
                    if classes[-1][0] <= 2 * len(items):
                        classes = size_classes(percent, 4 * len(items))
                    n.append(len(items))
                    a.append(int(items.sum(dtype=np.uint64).view(np.int64)))
                    b.append(int(mixed(items ^ SEEDS[-1]).sum(dtype=np.uint64).view(np.int64)))
                    found = class_keys(items, percent, classes) if len(items) else []
                    for k in (0, 1):
                        need, own = found[k] if k < len(found) else (None, None)
                        keys[2 * k].append(need)
                        keys[2 * k + 1].append(None if own is None else own.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                     pa.array(b, pa.int64()), *[pa.array(v, t) for v, t in zip(keys, 2 * (pa.int32(), pa.list_(pa.int64())), strict=True)]],
                    ["doc_id", "n_shingles", "set_a", "set_b", "need", "keys", "need_2", "keys_2"])
    return rows


def _meetings(keys: DataFrame) -> DataFrame:
    """``pivot, node``: pivots at which any two linked sets meet, from their ``node, need, key``.

    Linked sets share at least ``need`` keys. In any order of all keys, the last
    one that they share therefore comes after ``need - 1`` others in both sets,
    and as many keys of every set can be left out. Those go first whose pivots
    have the least in common with their sets: they are mostly equal by chance.
    """
    by_key = Window.partitionBy("key")
    ordered = F.struct(F.xxhash64("node"), "node")
    met = stored(keys.withColumn("pivot", F.min(ordered).over(by_key)["node"]).withColumn("other", F.max(ordered).over(by_key)["node"])
                 .filter("pivot != other").groupBy("node", "need", "pivot").agg(F.count("*").alias("n")), "jaccard-meetings")
    weights = met.filter("node != pivot").groupBy("pivot").agg(F.max("n").alias("weight"))
    place = Window.partitionBy("node", "need").orderBy("weight", F.xxhash64("pivot"), "pivot")
    kept = (met.join(weights, "pivot").withColumn("before", F.sum("n").over(place.rowsBetween(Window.unboundedPreceding, 0)))
            .filter("before >= need").select("pivot", "node").distinct())
    # A pivot that a single set is left at joins nothing.
    return (kept.withColumn("sets", F.count("*").over(Window.partitionBy("pivot")))
            .filter("sets > 1 AND node != pivot").select("pivot", "node"))


def _distances(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, linked, n = np.zeros(len(batch)), np.zeros(len(batch), bool), np.zeros(len(batch), np.int64)
            pivots = text_chunks(batch.column("pivot_text"), 1)
            last, pivot = None, None
            for i, (_, data, offsets) in enumerate(text_chunks(batch.column("text"), 1)):
                _, other, ends = next(pivots)
                if (key := other.tobytes()) != last:
                    last, pivot = key, next(iter(shingle_sets(other, ends, size)))
                items = next(iter(shingle_sets(data, offsets, size)))
                both = len(np.intersect1d(items, pivot, assume_unique=True))
                union = max(1, len(items) + len(pivot) - both)
                apart[i], linked[i], n[i] = 1 - both / union, 100 * both >= percent * union, len(items)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pivot"), batch.column("node"), pa.array(apart), pa.array(linked), pa.array(n)],
                ["pivot", "node", "apart", "linked", "elements"])
    return rows


def _compare(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Distances of ``pivot, node`` pairs: ``near`` and ``far`` differ where an id has several texts."""
    nodes = pairs.select("node").union(pairs.select("pivot"))
    texts = stored(with_ids(docs, nodes).distinct(), "jaccard-texts")
    return stored(
        pairs.join(texts.withColumnRenamed("doc_id", "node"), "node")
        .join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
        .select("pivot", "node", "text", "pivot_text")
        .mapInArrow(_distances(size, percent), "pivot long, node long, apart double, linked boolean, elements long")
        .groupBy("pivot", "node").agg(F.min("apart").alias("near"), F.max("apart").alias("far"),
                                      F.bool_or("linked").alias("linked"), F.max("elements").alias("elements")),
        "jaccard-distances")


def joined(sets: list[np.ndarray], nodes: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between different groups of the given sets, enough to join all groups that links join."""
    sizes, groups, links = np.array([len(s) for s in sets]), groups.copy(), []
    items, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
    first, ends = np.append(0, np.cumsum(np.bincount(place, minlength=len(items)))), np.cumsum(sizes)
    for i, end in enumerate(ends.tolist()):
        mine = place[end - sizes[i]:end]
        # How many elements each set has in common with this one.
        copies = first[mine + 1] - first[mine]
        at = np.arange(copies.sum()) + np.repeat(first[mine] - np.append(0, np.cumsum(copies)[:-1]), copies)
        both = np.bincount(owner[at], minlength=len(sets))
        for j in np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (both > 0)).tolist():
            if groups[i] != groups[j]:
                links.append((int(nodes[i]), int(nodes[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _join_region(size: int, percent: int):
    def join(table: pa.Table) -> pa.Table:
        text = table.column("text").combine_chunks()
        sets = [s for _, data, offsets in text_chunks(text) for s in shingle_sets(data, offsets, size)]
        links = joined(sets, table.column("node").to_numpy(), table.column("component").to_numpy(), percent)
        return pa.table({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate(("a", "b"))})
    return join


def _open(regions: DataFrame, groups: DataFrame, reach: float) -> DataFrame:
    """Members of regions that hold several groups.

    Adds ``component``, the region's size ``n`` and whether it is ``small`` enough for one task.

    Members of the pivot's own group stay where another group's member may
    lie within ``reach`` of them.
    """
    labels = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}"))
    rows = (regions.join(labels("node"), "node", "left").join(labels("pivot"), "pivot", "left")
            .withColumn("component", F.coalesce("of_node", "node"))
            .withColumn("own", F.col("component") == F.coalesce("of_pivot", "pivot")).drop("of_node", "of_pivot"))
    region = Window.partitionBy("region")
    rows = (rows.withColumn("nearest", F.min(F.when(~F.col("own"), F.col("near"))).over(region))
            .filter(~F.col("own") | (F.col("far") + reach + ROUNDING >= F.col("nearest"))))
    several = F.min("component").over(region) < F.max("component").over(region)
    size, elements = F.count("*").over(region), F.sum("elements").over(region)
    return (rows.withColumn("several", several).withColumn("n", size)
            .withColumn("small", (size <= LEAF) & (elements <= LEAF_ELEMENTS))
            .filter("several").drop("own", "nearest", "several"))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal members of large regions out so that any two of different groups meet in a block.

    A region's largest group need not meet itself: its parts only meet those of the others.
    """
    groups = members.groupBy("region", "component").agg(F.count("*").alias("n"), F.sum("elements").alias("elements")).groupBy(
        "region").agg(F.sum("n").alias("n"), F.sum("elements").alias("elements"), F.max(F.struct("n", "component", "elements")).alias("top"))
    parts = lambda n, elements: f"greatest(1, ceil(2 * ({n}) / {LEAF}), ceil(2 * ({elements}) / {LEAF_ELEMENTS}))"
    groups = groups.selectExpr("region", "top.component AS main", f"{parts('n - top.n', 'elements - top.elements')} AS rest",
                               f"{parts('top.n', 'top.elements')} AS mains")
    part = "if(component = main, rest + pmod(xxhash64(node), mains), pmod(xxhash64(node), rest))"
    return (members.drop("n").join(groups, "region").selectExpr("*", f"{part} AS part")
            .selectExpr("*", "explode(sequence(0L, if(component = main, rest, rest + mains) - 1)) AS other")
            .selectExpr("xxhash64(region, least(part, other), greatest(part, other)) AS region", "node", "component"))


def jaccard_groups(docs: DataFrame, threshold: float = 0.85, size: int = 4) -> DataFrame:
    """Groups of documents linked by their sets of ``size``-word shingles, one row per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets reaches
    ``threshold`` (in whole percent). Words are split at ASCII white space and
    A-Z are lower-cased. Reads ``doc_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``; ``n_shingles``, the size of the set (1 for a
    text of fewer words than ``size``, 0 for an empty or null one, which is
    linked with nothing); and ``component_id``, the smallest ``doc_id``
    reachable over links. Rows that repeat a ``doc_id`` are one document,
    linked when any of their texts is. A row without ``doc_id`` is linked with
    nothing and has no ``component_id``.
    """
    percent, reach = round(100 * threshold), 1 - threshold
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows = stored(docs.mapInArrow(_set_rows(size, percent),
                                  "doc_id long, n_shingles long, set_a long, set_b long, need int, keys array<long>, "
                                  "need_2 int, keys_2 array<long>"), "jaccard-sets")
    # One node for all documents with the same set: its smallest id.
    sets = stored(rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("node")), "jaccard-nodes")
    keys = (with_ids(rows.select("doc_id", "need", "keys", "need_2", "keys_2"), sets.select("node"))
            .selectExpr("doc_id AS node", "inline(array(struct(need, keys), struct(need_2 AS need, keys_2 AS keys)))")
            .select("node", "need", F.explode("keys").alias("key")))
    pairs = stored(_meetings(keys), "jaccard-pairs")

    found = _compare(pairs, docs, size, percent)
    links = found.filter("linked").select("pivot", "node")
    centre = found.select("pivot").distinct().selectExpr("pivot AS region", "pivot", "pivot AS node", "0D AS near", "0D AS far", "0L AS elements")
    regions = found.selectExpr("pivot AS region", "pivot", "node", "near", "far", "elements").unionByName(centre)
    regions = regions.withColumn("before", F.lit(None).cast("double"))
    groups = connected_components(links)
    while True:
        members = stored(_open(regions, groups, reach), "jaccard-regions")
        whole = members.filter("small").select("region", "node", "component")
        stuck = ~F.col("small") & F.coalesce(F.col("n") > SPLIT * F.col("before"), F.lit(False))
        leaves = stored(whole.unionByName(_blocks(members.filter(stuck))), "jaccard-leaves")
        texts = with_ids(docs, leaves.select("node")).distinct().withColumnRenamed("doc_id", "node")
        links = stored(links.union(leaves.join(texts, "node").groupBy("region").applyInArrow(
            _join_region(size, percent), "a long, b long")), "jaccard-links")
        large = members.filter(~F.col("small") & ~stuck)
        if large.isEmpty():
            break
        # New pivots: the one nearest to the old pivot, often the text the others were made from, and some at random.
        some = [F.min_by("node", F.when(F.col("node") != F.col("pivot"), F.col("far")))]
        some += [F.min_by("node", F.xxhash64("node", "region", F.lit(k))) for k in range(PIVOTS - 1)]
        pivots = large.groupBy("region").agg(F.array_distinct(F.array_compact(F.array(*some))).alias("pivots"))
        pairs = stored(large.select("region", "node", "n", "elements").join(pivots, "region")
                       .select("region", "node", "n", "elements", F.explode("pivots").alias("pivot")), "jaccard-pairs")
        found = _compare(pairs.filter("node != pivot").select("pivot", "node").distinct(), docs, size, percent)
        links = links.union(found.filter("linked").select("pivot", "node"))
        groups = connected_components(links)
        home = F.min("far").over(Window.partitionBy("region", "node"))
        regions = (pairs.join(found.drop("linked", "elements"), ["pivot", "node"], "left").na.fill(0.0, ["near", "far"])
                   .withColumn("home", home).filter(F.col("near") <= F.col("home") + 2 * reach + ROUNDING)
                   .select(F.xxhash64("region", "pivot").alias("region"), "pivot", "node", "near", "far", "elements",
                           F.col("n").cast("double").alias("before")))

    return (rows.select("doc_id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b"], "left")
            .join(connected_components(links), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
                    .alias("component_id")))
