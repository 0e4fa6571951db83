"""The robust estimates against plain numpy, with planted outliers and growing sources."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartier.llm import quality

FEATURES = {"a": 0.01, "b": 0.01}


def _table(spark, groups):
    rows = [(k, lang, source, float(a), float(b)) for k, (lang, source, (a, b)) in enumerate(
        (lang, source, x) for lang, source, xs in groups for x in xs)]
    return spark.createDataFrame(rows, "id long, lang string, source string, a double, b double")


def _cloud(seed, n, centre=(0, 0)):
    return np.random.default_rng(seed).multivariate_normal(centre, [[1, 0.8], [0.8, 1]], n)


def test_outliers_do_not_widen_the_norm(spark):
    far = np.array([[6.0, -6.0]] * 120)
    table = _table(spark, [("en", "web", _cloud(1, 400)), ("en", "web", far), (None, None, _cloud(2, 200, (50, 50)))])
    rows = quality.robust_distances(table, FEATURES).collect()
    assert len(rows) == 720
    assert min(r.distance for r in rows if 400 <= r.id < 520) > 10
    assert max(r.distance for r in rows if not 400 <= r.id < 520) < 6
    # Distances of clean rows follow the covariance that they were drawn from.
    clean = [r for r in rows if r.id < 400]
    true = [np.sqrt(np.array([r.a, r.b]) @ np.linalg.inv([[1, 0.8], [0.8, 1]]) @ np.array([r.a, r.b])) for r in clean]
    assert np.corrcoef(true, [r.distance for r in clean])[0, 1] > 0.97


def test_verdicts_change_smoothly_as_a_source_grows(spark):
    base, own = _cloud(3, 500), _cloud(4, 300, (4, 4))
    seen = []
    for n in (1, 99, 100, 300):
        rows = quality.robust_distances(_table(spark, [("en", "own", own[:n]), ("en", "web", base)]), FEATURES).filter("id = 0")
        seen.append(rows.first().distance)
    assert abs(seen[2] - seen[1]) < 0.1
    assert seen[0] > seen[-1]


def test_junk_is_rejected_and_clean_texts_stay(spark):
    # Made-up texts: plain sentences, and lines full of symbols.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, 80)) + "." for _ in range(150)]
    junk = [" ".join("#$%|<>"[k % 6] * 7 + str(k) for k in rng.integers(0, 999, 60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate([*texts, *junk, texts[0]])],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.union(docs.filter("doc_id = 1")).withColumn("distance", F.lit("other")).withColumn("n", F.lit(1))
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == 172
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.doc_id) if not r.kept] == list(range(150, 170))
    symbols = {r.doc_id: r.n_symbols for r in rows}
    assert all(symbols[150 + k] == sum(t.count(c) for c in "#*$%&|<>") for k, t in enumerate(junk))


@pytest.mark.parametrize("n", [1, 2, 3])
def test_tiny_groups_are_judged(spark, n):
    rows = quality.robust_distances(_table(spark, [("en", "web", _cloud(6, n))]), FEATURES).collect()
    assert len(rows) == n and all(r.distance is not None for r in rows)
