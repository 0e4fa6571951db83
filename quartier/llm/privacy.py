"""Personal data in texts, and the terms that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Taking these out is not enough when the words around them still
tell whose they were, so the corpus itself is asked how strongly a term
reveals a protected value: over distinct texts, their pointwise mutual
information is compared with the value's own information content. A ratio of
one means that the value follows from the term. Terms above a threshold are
marked as well wherever they stand in a document that holds the value.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.corpus import WORD, stored, whole_text
from quartier.llm.quality import _let
from quartier.operators.sizing import broadcast_if_small

# Matches are leftmost and as long as possible. Where a run of characters can
# only match from its start, the patterns do not try it from every position,
# and possessive groups keep long runs off the stack.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold before a pattern is tried.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words on either side of a value that may give it away, whatever lines they
# stand on, and the share of the value's information that a term may disclose.
WINDOW = 10
MAX_DISCLOSED = 0.8
# Texts without evidence that are added to those holding a term, so that a
# single text counts for less than many that agree.
_PRIOR = 1
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    # Every second digit from the right counts twice, less nine where that has two digits.
    n = F.length(digits)
    digit = lambda i: F.ascii(F.substring(digits, n - i, F.lit(1))) - 48
    value = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _let(_digits(value), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def running_sums(values: Column) -> Column:
    """Sums of an array's first 1, 2, ... numbers, in blocks so that long arrays stay cheap."""
    def plain(x: Column) -> Column:
        last = lambda a: F.coalesce(F.get(a, F.size(a) - 1), F.lit(0))
        return F.aggregate(x, F.array().cast("array<int>"), lambda a, v: F.concat(a, F.array(last(a) + v)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                         lambda b: plain(F.slice(values, b * _BLOCK + 1, _BLOCK)))

    def joined(sums: Column) -> Column:
        ends = plain(F.transform(sums, lambda x: F.get(x, F.size(x) - 1)))
        return _let(ends, lambda e: F.flatten(F.transform(sums, lambda x, i: F.transform(
            x, lambda v: v + F.coalesce(F.get(e, i - 1), F.lit(0))))))

    return F.when(F.size(values) > 0, _let(blocks, joined)).otherwise(F.array().cast("array<int>"))


def spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``start``, ``end`` (characters, end exclusive) and ``value``."""
    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        lengths = F.flatten(F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                                       lambda g, m: F.array(F.length(g), F.length(m))))
        return _let(running_sums(lengths), lambda at: F.transform(found, lambda m, i: F.struct(
            F.get(at, 2 * i).alias("start"), F.get(at, 2 * i + 1).alias("end"), m.alias("value"))))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,end:int,value:string>>")


def _found(kind: str) -> Column:
    text = F.col("text")
    valid = F.filter(spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(_SIGNS[kind]), valid).otherwise(_none())


def _nearby(before: Column, after: Column) -> Column:
    """The ``WINDOW`` whole words on either side of a value, without what is attached to it."""
    space = WORD.replace("[^", "[")
    first = lambda text: F.regexp_extract(text, rf"^(?:{WORD})?+((?:{space}{WORD}){{0,{WINDOW}}})", 1)
    return F.concat(F.reverse(first(F.reverse(before))), first(after))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _term_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """``term, term_texts``: in how many distinct texts each word stands; and the number of distinct texts."""
    docs = docs.select(F.xxhash64("text").alias("key"), "text")
    copies = stored(docs.groupBy("key").agg(F.count("*").alias("copies")), "privacy-copies")
    # Each of n copies counts as 1/n, so that only the keys of repeated texts are joined.
    words = (docs.join(broadcast_if_small(copies.filter("copies > 1")), "key", "left")
             .select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(_words(F.col("text"))).alias("term")))
    return words.groupBy("term").agg(F.round(F.sum("part")).alias("term_texts")), copies.count()


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame | None:
    """``value, term``: terms that disclose a found value; None if no term is a candidate.

    Two counts decide: in how many distinct texts of the corpus a term
    stands, and in how many of these near the value. Exact copies of a text
    count once, so a copied document proves nothing.
    """
    near = (found.filter("text IS NOT NULL")
            .select(F.xxhash64("text").alias("key"), "text", F.explode(F.concat(*PATTERNS)).alias("s"))
            .select("key", F.col("s.value").alias("value"),
                    _nearby(F.expr("substring(text, 1, s.start)"), F.expr("substring(text, s.end + 1)")).alias("near")))
    values = near.select("key", "value").distinct().groupBy("value").agg(F.count("*").alias("value_texts"))
    pairs = stored(near.select("key", "value", F.explode(_words(F.col("near"))).alias("term")).distinct()
                   .groupBy("value", "term").agg(F.count("*").alias("both")).join(values, "value"), "privacy-pairs")
    if pairs.isEmpty():
        return None
    known, n = _term_texts(docs)
    usual = F.col("value_texts") / F.lit(float(n))
    given_term = (F.col("both") + _PRIOR * usual) / (F.greatest("term_texts", "both") + _PRIOR)
    # A value that stands in every text has nothing to disclose.
    return (pairs.filter(F.col("value_texts") < n).join(known, "term")
            .filter(F.log2(given_term / usual) >= -MAX_DISCLOSED * F.log2(usual)).select("value", "term"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id, text``; null: empty).

    Returns one row per row of ``docs``: ``doc_id``, and arrays of ``start,
    end, value`` (characters, end exclusive) for each of ``email``, ``ip``,
    ``card``, ``phone`` and ``term``, the last for terms that disclose a value
    found in the same text; ``sanitised``, the text with all of them replaced
    by their kind (null where nothing was found). Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    found = docs.select("doc_id", "text", *[_found(k).alias(k) for k in PATTERNS])
    some = F.size(F.concat(*PATTERNS)) > 0
    found = stored(found.withColumn("text", F.when(some, F.col("text"))), "privacy-found")
    revealing = revealing_terms(found, docs)
    if revealing is None:
        rows = found.withColumn("term", _none())
    else:
        texts = found.filter("text IS NOT NULL").withColumn("key", F.xxhash64("text"))
        terms = (texts.select("key", F.explode(F.concat(*PATTERNS)).alias("s")).select("key", "s.value").distinct()
                 .join(revealing, "value").groupBy("key").agg(F.collect_set("term").alias("terms")))
        # Words inside a found value go with it.
        inside = lambda w: F.exists(F.concat(*PATTERNS), lambda s: (s["start"] <= w["start"]) & (w["end"] <= s["end"]))
        marked = F.filter(spans(F.col("text"), WORD), lambda w: F.array_contains("terms", F.lower(w["value"])) & ~inside(w))
        rows = (texts.join(terms, "key", "left")
                .withColumn("term", F.when(F.col("terms").isNotNull(), marked).otherwise(_none())).drop("key", "terms")
                .unionByName(found.filter("text IS NULL").withColumn("term", _none())))
    return rows.withColumn("sanitised", sanitised()).drop("text")


def sanitised() -> Column:
    """The text with its spans replaced by their kind; of overlapping spans the first counts."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("end"), F.lit(kind).alias("kind")))

    every = F.array_sort(F.concat(*[named(k) for k in [*PATTERNS, "term"]]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        F.concat(a["done"], F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"],
                 F.lit("]")).alias("done"), (-s["end"]).alias("at")))
    return F.aggregate(every, start, step, lambda a: F.concat(a["done"], F.substring(
        F.col("text"), a["at"] + 1, F.length("text"))))


def span_list(kinds: list[str]) -> Column:
    """All spans of ``kinds`` as ``kind:start:end``, by kind as listed, then start, comma-joined."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*[named(k) for k in kinds]), ",")
