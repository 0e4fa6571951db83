"""Divergences between sources equal a plain computation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from quartier.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, lang string, source string, term string, n int, value string, rank int"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _expected(docs):
    docs = [(t or "", lang or "", source or "") for t, lang, source in docs]
    out = []
    for lang in {d[1] for d in docs}:
        found = [(source, Counter(TERM.findall(_lower(t)))) for t, k, source in docs if k == lang]
        within = Counter(term for _, c in found for term in c)
        kept = [t for t, n in within.items() if n >= 3]

        def shares(some):
            total = Counter()
            for c in some:
                total.update(c)
            n = sum(total[t] for t in kept)
            return total, {t: 1 + 10 ** 9 * (total[t] + 1) // (n + len(kept)) for t in kept}

        _, q = shares([c for _, c in found])
        sources = {s: shares([c for x, c in found if x == s]) for s in {s for s, _ in found}}
        for s, (total, p) in sources.items():
            f = lambda a, b, t: (a[t] - b[t]) ** 2 // b[t]
            pairs = [("pair", o, sum(f(p, r, t) for t in kept)) for o, (_, r) in sources.items() if o != s]
            alone = [("term", t, f(p, q, t)) for t in kept if total[t] and p[t] > q[t]]
            for rows in (pairs, sorted(alone, key=lambda r: (-r[2], r[1].encode()))[:200]):
                rows.sort(key=lambda r: (-r[2], r[1].encode()))
                out += [(lang, s, *r, k) for k, r in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize(("sources", "terms"), [(64, 4096), (2, 16)])
def test_equals_plain_divergence(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERM_BLOCK", terms)
    rng = random.Random(3)
    vocabulary = ["The", "the", "a", "É", "é", "日本", "x-y", "it's", "3d", *(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300))]
    docs = [(" ".join(rng.choices(vocabulary, k=rng.randrange(80))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", "", None]))
            for _ in range(150)]
    docs += [(None, "en", "empty"), ("123 --", "xx", "none"), ("", "xx", "z"), ("word " * 30_000, "en", "a"), docs[0], docs[0]]
    rows = [(k, *d, "t", 1, "v", 2) for k, d in enumerate(docs)]
    found = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == _expected(docs)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, total = [0, 10 ** 12, 3 * 10 ** 14 + 7], 7 * 10 ** 14 + 3
    assert divergence.shares(np.array(counts), np.int64(total)).tolist() == [1 + 10 ** 9 * (c + 1) // total for c in counts]
