"""Quality rules: fixed limits and robust outliers per language and source.

Texts are reduced to a few statistics. Fixed limits reject what is too short
or mostly repeats itself. The rest is judged against its own kind: for each
language and source, the minimum covariance determinant estimates centre and
scatter from the most concentrated part of the documents, so junk does not
widen the norm it is judged by, and documents far from the centre by
Mahalanobis distance are rejected. The fewer documents a source has, the more
its language's estimate counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.corpus import WORD, stored, whole_text
from quartier.operators.sizing import broadcast_if_small

RUN_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Statistics whose joint distribution is estimated, each with the least
# spread it is taken to have: smaller deviations are never unusual.
FEATURES = {"symbols": 0.04, "word_length": 0.1, "repeated": 0.05, "marks": 0.08}
# Part of a group that the estimate is made from, and steps to find it.
CORE = 0.5
STEPS = 4
# Documents at which a source's own estimate weighs as much as its language's.
SHARED_WEIGHT = 100
# Distance from the centre, in standard deviations, beyond which a document is rejected.
CUTOFF = 8.0
# Median of the chi-squared distribution with as many degrees of freedom as features.
_CHI2_MEDIAN = {1: 0.455, 2: 1.386, 3: 2.366, 4: 3.357, 5: 4.351, 6: 5.348}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    # Evaluates ``value`` once for a body that uses it several times.
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside runs of ``RUN_WORDS`` words that occur twice or more, the first included."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - RUN_WORDS + 1),
                       lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)))

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
            return F.filter(F.transform(s, lambda x, k: F.when(
                same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)), x["i"])), lambda i: i.isNotNull())

        start = F.struct(F.lit(0).alias("n"), F.lit(-RUN_WORDS).alias("last"))
        step = lambda a, i: F.struct((a["n"] + F.least(F.lit(RUN_WORDS), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(F.array_sort(_let(ordered, places)), start, step, lambda a: a["n"])

    # Most texts repeat no run, which a set of the runs tells quickly.
    count = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > RUN_WORDS, count).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and statistics of every whole text (null: empty).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words`` (see ``repeated_words``); ``n_marks``,
    characters in words that are neither letters nor digits.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    taken = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.col("source").cast("string").alias("source"), whole_text().alias("text"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
    return rows.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        taken(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        taken(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+").cast("long").alias("n_marks"))


def _distance(rows: DataFrame, names: list[str]) -> Column:
    # Squared Mahalanobis distance: forward substitution with the factor of the scatter.
    z: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest -= F.col(f"l_{i}_{j}") * z[j]
        z.append(rest / F.col(f"l_{i}_{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _estimate(core: DataFrame, names: list[str]) -> DataFrame:
    # Mean and covariance per group, as columns.
    return core.groupBy("_group").agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
        *[F.covar_pop(x, names[j]).alias(f"c_{i}_{j}") for i, x in enumerate(names) for j in range(i + 1)])


def _factored(centre: DataFrame, features: dict[str, float]) -> DataFrame:
    # Adds the Cholesky factor of the covariance widened by the least spreads.
    for i, x in enumerate(features):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (features[x] ** 2 if i == j else 0.0)
            for k in range(j):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            centre = centre.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return centre


def _first_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    # The medians, once with no spread but the least and once with each feature's middle half.
    quartiles = rows.groupBy("_group").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, x in enumerate(names)])
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2)) * F.col("_group.start")
    return quartiles.select(
        "_group", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])


def robust_estimates(rows: DataFrame, features: dict[str, float] | None = None) -> DataFrame:
    """Centre and scatter of the ``features`` for each value of the column ``of``.

    The minimum covariance determinant is sought from two starts. Each
    repeatedly estimates mean and covariance from the ``CORE`` part of the
    group that is nearest to the last estimate, which never raises the
    determinant; the smaller one is taken. Returns ``of, n, scale`` and the
    estimate as columns ``m_i`` and ``c_i_j``; ``scale`` brings squared
    distances to where a normal distribution's median would be, but never
    below the features' least spread. Groups are only aggregated, never
    gathered; null keys are a group of their own.
    """
    features = features or FEATURES
    names = list(features)
    keyed = rows.select(F.explode(F.array(*[F.struct("of", F.lit(s).alias("start")) for s in (0, 1)])).alias("_group"), *names)
    centre = _first_estimates(keyed, names)
    for step in range(STEPS + 1):
        centre = stored(_factored(centre, features), "quality-centres")
        near = (keyed.join(broadcast_if_small(centre), "_group")
                .select("_group", *names, _distance(keyed, names).alias("_d")))
        part = near.groupBy("_group").agg(F.percentile_approx("_d", CORE, 1000).alias("_most"), F.count("*").alias("n"))
        if step < STEPS:
            centre = _estimate(near.join(broadcast_if_small(part), "_group").filter("_d <= _most"), names)
    volume = sum((F.log(f"l_{i}_{i}") for i in range(1, len(names))), F.log("l_0_0"))
    scale = F.greatest(F.lit(1.0), F.col("_most") / _CHI2_MEDIAN[len(names)])
    kept = [c for c in centre.columns if c[:2] in ("m_", "c_")]
    best = F.min_by(F.struct("n", scale.alias("scale"), *kept), F.struct(volume, "_group.start"))
    return (centre.join(part, "_group").groupBy(F.col("_group.of").alias("of")).agg(best.alias("_b"))
            .select("of", "_b.*"))


def robust_distances(rows: DataFrame, features: dict[str, float] | None = None) -> DataFrame:
    """Add ``distance``: how unusual each row is within its ``lang`` and ``source``.

    A source's own estimate is blended with that of its whole language. Its
    weight is ``n / (n + SHARED_WEIGHT)`` for ``n`` documents, so it grows
    smoothly from none for a source without documents to nearly all.
    """
    features = features or FEATURES
    names = list(features)
    own, whole = F.struct("lang", "source", F.lit(True).alias("own")), F.struct(
        "lang", F.lit(None).cast("string").alias("source"), F.lit(False).alias("own"))
    found = stored(robust_estimates(rows.select(F.explode(F.array(own, whole)).alias("of"), *names), features),
                   "quality-estimates")
    values = [c for c in found.columns if c not in ("of", "n")]
    sources = found.filter("of.own").select(F.struct("of.lang", "of.source").alias("_group"), "n",
                                            *[F.col(c).alias(f"own_{c}") for c in values])
    languages = found.filter("NOT of.own").select(F.struct("of.lang").alias("_lang"), *values)
    weight = F.col("n") / (F.col("n") + SHARED_WEIGHT)
    blend = (sources.withColumn("_lang", F.struct("_group.lang")).join(languages, "_lang")
             .select("_group", *[(weight * F.col(f"own_{c}") + (1 - weight) * F.col(c)).alias(c) for c in values]))
    blend = stored(_factored(blend, features), "quality-blends")
    return (rows.withColumn("_group", F.struct("lang", "source")).join(broadcast_if_small(blend), "_group")
            .withColumn("distance", F.sqrt(_distance(rows, names) / F.col("scale")))
            .select(*rows.columns, "distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``docs``.

    Reads ``doc_id, text, lang, source``; other columns are ignored. Adds to
    ``text_statistics``: ``base_failed`` (fewer than ``MIN_WORDS`` words, or
    over ``MAX_REPEATED_PERCENT`` percent of them in repeated runs),
    ``distance`` within the language and source (null where the fixed limits
    fail), and ``kept``. Null languages and sources are groups of their own.
    Repeated rows are judged and returned each time.
    """
    stats = stored(text_statistics(docs), "quality-statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = with_features(stats.filter("NOT base_failed"))
    judged = robust_distances(judged).select(*stats.columns, "distance")
    failed = stats.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.union(failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))


def with_features(stats: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``: ratios whose spread does not depend on the length."""
    words = F.col("n_words")
    return (stats.withColumn("symbols", F.sqrt(F.col("n_symbols") / F.col("word_chars")))
            .withColumn("word_length", F.log(F.col("word_chars") / words))
            .withColumn("repeated", F.sqrt(F.col("n_repeat_words") / words))
            .withColumn("marks", F.sqrt(F.col("n_marks") / F.col("word_chars"))))
