"""The hash tree equals one that is built in plain Python, and proofs detect changes."""

from __future__ import annotations

import hashlib

import pytest

from quartier.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, received string, hash int, root string, pos int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def _tree(nodes):
    """Top of the tree and, per leaf, the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 3
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes, at = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4])))
              for s in sources]
    tops = [_tree([_leaf(r, r[4]) for r in g]) for g in groups]
    root, above = _tree([t[0] for t in tops])
    out = []
    for group, (subroot, paths), upper in zip(groups, tops, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = _leaf(row, row[5])
            for before, after in path + upper:
                node = _h(before, node, after)
            proof = _h(*(b + a for b, a in path + upper))
            out.append((row[0], _leaf(row, row[4]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def _rows(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = [None, "", "a\nb", "é\n" * 5, f"text {n}"][n % 5]
            received = text.replace("\n", "") if text and n % 2 else text
            rows.append((n * 7 % 1009, source, None if n % 11 == 0 else "en", n, text, received, 1, "x", 2))
            n += 1
    return rows


SEVERAL = {None: 1, "a": 100, "": 2, "é": 9, "b": 27, "c": 28, "d": 3, "e": 10}


@pytest.mark.parametrize(("levels", "sizes"), [(2, SEVERAL), (7, SEVERAL), (2, {"a": 82}), (7, {"a": 1})])
def test_equals_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    rows = _rows(sizes)
    if len(rows) > 100:
        # Rows without an id, and rows that repeat one, wholly or in part.
        rows += [(None, "a", *rows[5][2:]), (None, "a", *rows[6][2:]), rows[7], (rows[8][0], *rows[9][1:])]
    found = merkle.manifest(spark.createDataFrame(rows, COLUMNS).repartition(5), "received")
    found = found.withColumn("proof", merkle.proof_digest(found.path))
    assert sorted((tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root",
                                                  "verified").collect()), key=str) == _expected(rows)


def test_empty_table_and_very_long_text(spark):
    assert merkle.manifest(spark.createDataFrame([], COLUMNS), "received").count() == 0
    long = (1, "a", "en", 1, "word " * 400_000, "word " * 400_000 + ".", 1, "x", 2)
    row = merkle.manifest(spark.createDataFrame([long], COLUMNS), "received").first()
    assert row.leaf == row.subroot == row.root == _leaf(long, long[4]) and row.path == [] and not row.verified
