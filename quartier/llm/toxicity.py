"""Toxicity scores: boosted trees over a few dense features, calibrated.

The features say how a text speaks, not about what: the density of abusive
terms, how close they stand to a word for "you", capitals, exclamation marks
and disguised spellings. Abusive terms are a short list of insults plus words
and word beginnings that the labelled rows show to be typical of toxic texts.
Gradient-boosted trees turn the features into a probability, and an isotonic
fit on rows that the trees have not seen corrects it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.corpus import stored, whole_text

# Common insults.
INSULTS = frozenset("""clown disgusting dumb fool garbage idiot idiotic imbecile loser moron pathetic
scum stupid trash ugly worthless""".split())
# Words for the person spoken to, in the languages of the corpus.
YOU = frozenset("""you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein
deine ihr euch euer sie ihnen usted ustedes tú ti tus vosotros vuestro""".split())
# Characters that stand for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
                           "!": "i", "*": None, ".": None, "-": None, "_": None})
EDGES = ".,;:!?\"'()[]{}<>|#$%&*+-=/\\~`^_…«»“”„¿¡"

# Most labelled rows that a model is fitted on, taken by a hash of the id.
MAX_LABELLED = 20_000
# Lengths of word beginnings that may become terms, and how typical a term
# must be: documents that hold it, and times as frequent in toxic ones.
BEGINNINGS = range(3, 10)
MIN_DOCUMENTS = 8
MIN_RATIO = 12
NEAR_WORDS = 5
# Words whose place in the lexicon a task remembers.
REMEMBERED_WORDS = 300_000

FEATURES = ["terms", "term_count", "near_you", "disguised_terms", "disguised", "capitals", "shouts"]


def _words(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def _terms(word: str) -> tuple[str, ...]:
    # A word, and its beginnings marked as such.
    return (word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n))


def typical_terms(labelled: DataFrame) -> list[str]:
    """All typical terms of toxic texts (``text, toxic``).

    Their number is bounded by the labelled rows: each term stands in
    ``MIN_DOCUMENTS`` or more of them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic].update({t for w in set(_words(text)) if len(w) > 2 for t in _terms(w)})
        terms = [t for t, n in seen[1].items()] + [t for t in seen[0] if t not in seen[1]]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
                                          "clean": pa.array([seen[0][t] for t in terms], pa.int64())})

    toxic, clean = (F.sum(F.when(F.col("toxic") == k, 1).otherwise(0)) for k in (1, 0))
    n = labelled.agg(toxic.alias("toxic"), clean.alias("clean")).first()
    ratio = (F.col("toxic") / (n.toxic or 1)) / ((F.col("clean") + 1) / ((n.clean or 0) + 1))
    found = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
             .mapInArrow(rows, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= MIN_DOCUMENTS) & (ratio >= MIN_RATIO)))
    return [r.term for r in found.select("term").collect()]


_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")


class Lexicon(dict):
    """Tells whether a word is an abusive term or begins like one; remembers words."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms = INSULTS.union(terms)

    def __missing__(self, word: str) -> bool:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = any(t in self.terms for t in _terms(word))
        return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for one whole text."""
    words = _words(text)
    n = len(words) or 1
    hits = [i for i, w in enumerate(words) if lexicon[w]]
    odd = [w for w in set(words) if w and not w.isalpha()]
    plain = {w: w.translate(DISGUISES) for w in odd}
    hidden = sum(1 for w in odd if not lexicon[w] and plain[w] in lexicon.terms)
    disguised = sum(1 for w in odd if w[:1].isalpha() and plain[w].isalpha())
    near = 0
    if hits:
        you = np.array([i for i, w in enumerate(words) if w in YOU] or [-n - NEAR_WORDS])
        at = np.searchsorted(you, hits)
        gap = np.minimum(abs(you[np.minimum(at, len(you) - 1)] - hits), abs(you[np.maximum(at - 1, 0)] - hits))
        near = int((gap <= NEAR_WORDS).sum())
    capitals = sum(map(len, _CAPITALS.findall(text)))
    return [len(hits) / n, float(len(hits)), near / n, hidden / n, disguised / n, capitals / (len(text) or 1),
            (text.count("!") + text.count("?")) / n]


def with_features(docs: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``FEATURES`` of every row of ``docs`` (with ``text``)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            values = np.array([features(t, lexicon) for t in batch.column("text").to_pylist()], float)
            columns = list(values.reshape(-1, len(FEATURES)).T)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *map(pa.array, columns)],
                                             [*keep, *FEATURES])

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"{k} {kinds[k]}" for k in keep] + [f"{f} double" for f in FEATURES])
    return docs.select(*keep, "text").mapInArrow(rows, schema)


class Model:
    """Fitted trees and calibration; ``score`` applies them to documents."""

    def __init__(self, terms: list[str], trees, calibration, rate: float):
        self.terms, self.trees, self.calibration, self.rate = terms, trees, calibration, rate

    def _probability(self, rows: DataFrame) -> DataFrame:
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)
        return self.trees.transform(assembled).withColumn("_chance", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for each row of ``docs`` (``doc_id, text``)."""
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.rate).alias("score"))
        rows = self._probability(with_features(docs, self.terms, ["doc_id"]))
        # The fit has steps; the trees' own probability orders rows within one.
        score = 0.98 * F.col("_fitted") + 0.02 * F.col("_chance")
        return self.calibration.transform(rows).select("doc_id", _between(score).alias("score"))


def _between(score: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Model:
    """Learn toxicity from ``labels`` (``doc_id, toxic`` 0 or 1) of ``docs``.

    At most ``most`` labelled rows are used, chosen by a hash of the id, so
    the fit costs the same for any corpus; a quarter of them serves the
    calibration. Repeated labels count once, toxic if any says so; null ids
    and labels are left out. If the rows hold only one class, the model
    scores every text with its share of toxic rows (none: 0).
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
                  .join(F.broadcast(chosen), "doc_id"), "toxicity-labelled")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model([], None, None, float(1 in counts))
    second = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    terms = typical_terms(rows.filter(~second))
    table = stored(with_features(rows, terms, ["doc_id", "toxic"]), "toxicity-features")
    model = Model(terms, None, None, counts[1] / sum(counts.values()))
    fitted = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(table.filter(~second))
    if fitted.select("toxic").distinct().count() < 2 or not table.filter(second).limit(1).count():
        return model
    model.trees = GBTClassifier(labelCol="toxic", featuresCol="_features", maxDepth=3, maxIter=20, seed=1).fit(fitted)
    held = model._probability(table.filter(second)).select("_chance", F.col("toxic").cast("double").alias("toxic"))
    model.calibration = IsotonicRegression(featuresCol="_chance", labelCol="toxic", predictionCol="_fitted").fit(held)
    return model
