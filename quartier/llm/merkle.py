"""A hash tree over a corpus, to prove that documents are unchanged.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, are
hashed in runs of three until one node is left; the nodes of all sources, in
order of their names, are joined in the same way to the root. A document's
proof is the list of its ancestors' siblings: with it, whoever knows the root
can check a single document without the others.

Rows get their place within their source first. Each level is then a set of
window columns: ``lag`` and ``lead`` by the level's fixed distance fetch a
node's siblings, masked by its slot in the run and the run's length, and the
row of the first child hashes the parent. Windows span ``BLOCK`` leaves, which
runs never cross, so a source of any size is spread over many tasks and
``LEVELS`` levels cost one shuffle. The tops of the blocks are the leaves of
the next tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.corpus import stored
from quartier.operators.sizing import broadcast_if_small

ARITY = 3
LEVELS = 7
BLOCK = ARITY ** LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes; null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``pos``, each row's place in its group from 0, and ``n``, the group's size.

    Rows are sorted by range over all tasks; only the number of rows per task
    and group is summed up, so a group of any size needs no task of its own.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    keys = [*group, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("part", F.spark_partition_id()).withColumn("at", in_task), "merkle-order")
    spans = placed.groupBy(*group, "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    every = Window.partitionBy(*group)
    spans = stored(spans.select(
        *group, "part", (F.sum("rows").over(every.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(every).alias("n")), "merkle-spans")
    return (placed.join(broadcast_if_small(spans), [*group, "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _levels(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Build ``LEVELS`` levels over ``pos, n, hash``.

    Adds ``block``, ``path`` (the siblings of the node's ancestors in the
    block) and, on the first row of a block, ``up``, the block's own node.
    """
    kept = nodes.columns
    rows = nodes.selectExpr("*", f"pos div {BLOCK} AS block", "hash AS up")
    within = f"(PARTITION BY {', '.join([*group, 'block'])} ORDER BY pos"
    runs = []
    for level in range(LEVELS):
        step = ARITY ** level
        several, slot = f"n > {step}", f"pos div {step} % {ARITY}"
        length = f"least({ARITY}, ceil(n / {step}) - pos div {step} + {slot})"
        before = [f"if({slot} >= {k}, lag(up, {k * step}) OVER {within}), '')" for k in range(ARITY - 1, 0, -1)]
        after = [f"if({slot} + {k} < {length}, lead(up, {k * step}) OVER {within}), '')" for k in range(1, ARITY)]
        # The first row of a node has its siblings; the first child's row hashes the parent.
        rows = rows.selectExpr(*kept, "block", *runs, "up", f"""if({several} AND pos % {step} = 0, struct(
            concat({', '.join(before)}) AS before, concat({', '.join(after)}) AS after), NULL) AS run{level}""")
        runs.append(f"run{level}")
        rows = rows.selectExpr(*kept, "block", *runs, f"""CASE WHEN pos % {ARITY * step} = 0 THEN
            if({several}, sha2(concat(up, run{level}.after), 256), up) END AS up""")
    # Every leaf takes its ancestors' siblings from the ancestors' first rows.
    so_far = f"{within} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    path = ", ".join(f"last({r}, true) OVER {so_far}" for r in runs)
    return rows.selectExpr(*kept, "block", "up", f"array_compact(array({path})) AS path")


def _tree(nodes: DataFrame, group: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of each group's tree and, last, its top: ``pos = 0, n = 1, hash``."""
    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tops = _levels(tiers[-1], group).filter(F.col("pos") % BLOCK == 0)
        tiers.append(stored(tops.select(*group, F.col("block").alias("pos"),
                                        F.ceil(F.col("n") / BLOCK).alias("n"), F.col("up").alias("hash")), "merkle-tier"))
    return tiers[:-1], tiers[-1]


def _proofs(tiers: list[DataFrame], tops: DataFrame, group: list[str]) -> DataFrame:
    """The first tier's rows with their whole ``path``; ``tops`` has ``pos``, ``path`` and what all rows get."""
    for tier in reversed(tiers):
        above = broadcast_if_small(tops.withColumnsRenamed({"pos": "block", "path": "above"}))
        tops = (_levels(tier, group).drop("up").join(above, [*group, "block"])
                .withColumn("path", F.concat("path", "above")).drop("above", "block"))
        if tier is not tiers[0]:
            tops = stored(tops.drop("n", "hash"), "merkle-proofs")
    return tops


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """The hash tree of ``docs`` (``doc_id, source, lang, n_chars, text``), one row per document.

    Returns ``doc_id``; ``leaf``; ``subroot``, the top of the document's
    source; ``root``; and ``path``, its proof: per level, from the leaf up,
    the siblings ``before`` and ``after`` its ancestor. With ``received``, the
    name of a column with the texts as they arrived elsewhere, the leaf is
    also computed from that text and folded with the proof: ``folded_root``,
    and ``verified`` where it equals the root.

    Nulls are values of their own: rows without a source form one source,
    which comes first, and so do rows without ``doc_id`` within theirs. Rows
    that repeat a ``doc_id`` follow each other in the order of their hashes.
    Other columns are ignored; an empty table has no tree and no rows.
    """
    values = [F.col(c) for c in FIELDS]
    changed = F.when(~F.col("text").eqNullSafe(F.col(received)), leaf_hash(*values[:-1], F.col(received))) if received else F.lit(None)
    # A mark keeps sources apart from null and in the same order.
    leaves = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("group"),
                                leaf_hash(*values).alias("hash"), changed.cast("string").alias("changed"),
                                F.monotonically_increasing_id().alias("row")), "merkle-leaves")
    tiers, subroots = _tree(_numbered(leaves, ["group"], ["doc_id", "hash", "row"]), ["group"])
    top_tiers, root = _tree(_numbered(subroots.select("group", "hash"), [], ["group"]), [])
    none = F.array().cast("array<struct<before:string,after:string>>")
    sources = _proofs(top_tiers, root.select("pos", none.alias("path"), F.col("hash").alias("root")), [])
    sources = stored(sources.select("group", F.lit(0).cast("long").alias("pos"), "path", F.col("hash").alias("subroot"), "root"),
                     "merkle-sources")
    out = _proofs(tiers, sources, ["group"]).select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", "changed")
    if received:
        out = (out.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
               .withColumn("verified", F.col("folded_root") == F.col("root")))
    return out.drop("changed")
