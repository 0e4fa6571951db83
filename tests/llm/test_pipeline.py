"""Pipeline stages on made-up documents, some of which share an id or have none."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, _n long"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randrange(2, 9))) for _ in range(n)) + "."


BENCHMARK = _text(99, 40)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", 1, 2, 3) for i, t in rows], COLUMNS)


def _left(df):
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("stage, bad", [
    (pipeline.keep_good, "too short"), (pipeline.remove_benchmarks, _text(7) + " " + BENCHMARK + " " + _text(8)),
    (pipeline.keep_distinct, _text(1) + " more")])
def test_rows_are_judged_by_themselves(spark, tables, stage, bad):
    # Clean and bad rows share the id 2 or have none.
    clean = [(1, _text(1)), (2, _text(2)), (None, _text(3)), (None, _text(4)), (5, _text(5))]
    docs = _docs(spark, clean + [(2, bad), (None, bad)])
    assert _left(stage(spark, docs, tables)) == sorted(clean, key=str)
    assert _left(stage(spark, docs.limit(0), tables)) == []


def test_mix_repeats_or_drops_whole_documents(spark, tables):
    rows = [(k % 20 if k % 3 else None, _text(k)) for k in range(60)]
    left = _left(pipeline.mix_sources(spark, _docs(spark, rows), tables))
    assert set(left) <= set(rows) and max(left.count(r) for r in left) <= 2
    # One source alone is to have one and a half times its size.
    assert 75 <= len(left) <= 105
    assert _left(pipeline.mix_sources(spark, _docs(spark, []), tables)) == []
