"""The metric-space join finds the same groups as a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quartier.llm import jaccard_join
from quartier.llm.jaccard_join import class_keys, joined, segment_keys, size_classes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, node long, component long, keys string"


def _set(text):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def _groups(texts):
    sets, group = {i: _set(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


def _changed(rng, words, n):
    words = list(words)
    for k in rng.sample(range(len(words)), n):
        words[k] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def _texts():
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    out = ["", None, " \n", "one two", "ONE two", "one two three four five six seven eight nine ten", "ten one two three"]
    base = words(200)
    # Copies linked through their origin alone, a chain of slow changes, and texts that share a passage.
    out += [_changed(rng, base, 3) for _ in range(40)] + [" ".join(base)]
    step = " ".join(words(120))
    for _ in range(12):
        out.append(step)
        step = _changed(rng, step.split(), 2)
    passage = words(60)
    out += [" ".join(words(60) + passage + words(60)) for _ in range(20)]
    out += [_changed(rng, words(n), 0) for n in (5, 9, 10, 11, 40, 9000)]
    short = words(14)
    out += [" ".join(short[:k]) for k in range(8, 15)]
    return dict(enumerate(out))


@pytest.mark.parametrize("leaf", [128, 6])
def test_equals_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 3)
    texts = _texts()
    rows = [(i, t, 1, 2, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[9], (None, "one two", 1, 2, "x")], COLUMNS).repartition(3)
    found = jaccard_join.jaccard_groups(docs).collect()
    assert len(found) == len(texts) + 2
    expected = _groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_empty_table(spark):
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], COLUMNS)).count() == 0


def test_linked_sets_share_a_segment():
    rng = np.random.default_rng(1)
    classes = size_classes(85, 10_000)
    for _ in range(3000):
        n = int(rng.choice([7, 8, 9, 10, 13, 20, 33, 60, 150]))
        a = rng.integers(0, 1 << 63, n, np.uint64)
        # As many differences as linked sets can have, as losses, gains or both.
        gone = int(rng.integers(0, n * 15 // 100 + 1))
        new = (100 * (n - gone) - 85 * n) // 85
        b = np.append(a[gone:], rng.integers(0, 1 << 63, max(0, new), np.uint64))
        assert 100 * (n - gone) >= 85 * (n + max(0, new))
        if gone or new > 0:
            assert len(np.intersect1d(segment_keys(np.unique(a), 85, classes), segment_keys(np.unique(b), 85, classes)))


def test_linked_sets_share_as_many_keys_as_they_need():
    rng = np.random.default_rng(2)
    classes = size_classes(85, 10_000)
    for _ in range(1000):
        n = int(rng.integers(7, 600))
        a = rng.integers(0, 1 << 63, n, np.uint64)
        gone = int(rng.integers(1, n * 15 // 100 + 1))
        b = np.append(a[gone:], rng.integers(0, 1 << 63, max(0, (100 * (n - gone) - 85 * n) // 85), np.uint64))
        x, y = (class_keys(np.unique(v), 85, classes) for v in (a, b))
        assert any(len(np.intersect1d(p, q)) >= max(k, m) for k, p in x for m, q in y)


def test_sets_with_too_few_common_keys_do_not_meet(spark):
    # 1 and 2 share three keys; 3 shares one with another set, but needs two.
    keys = {1: [10, 11, 12, 20], 2: [10, 11, 12, 21], 3: [20, 30, 31], 4: [40, 41, 42]}
    rows = spark.createDataFrame([(i, 2, k) for i, own in keys.items() for k in own], "node long, need int, key long")
    assert {frozenset(r) for r in jaccard_join._meetings(rows).collect()} == {frozenset((1, 2))}


def test_links_join_groups_once():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [1, 2, 3], [1, 2, 3], [7, 8])]
    assert joined(sets, np.array([10, 11, 12, 13]), np.array([10, 11, 10, 13]), 85) == [(10, 11)]
