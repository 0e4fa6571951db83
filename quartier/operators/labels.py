"""Display labels: listed keys, per-language labels and field-name slugs.

The label table holds ``lang, kind, key, label, position`` rows for kinds
``category`` and ``shift``. A key is *listed* when the table has it, matched
exactly (case, spaces and accents matter). Keys that are not listed keep
their own text as label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.text import slug

# Language whose positions order keys when a language is not given.
ORDER_LANG = "fr"


def listed_keys(labels: DataFrame, kind: str) -> DataFrame:
    """``key, position`` of the listed keys of ``kind``.

    Positions are those of the French rows, else the smallest over
    languages.
    """
    rows = labels.filter(F.col("kind") == kind)
    return (rows.groupBy("key")
            .agg(F.coalesce(F.min(F.when(F.col("lang") == ORDER_LANG, F.col("position"))),
                            F.min("position")).alias("position")))


def listed_categories(labels: DataFrame) -> DataFrame:
    """``category, position`` of the listed categories."""
    return listed_keys(labels, "category").withColumnRenamed("key", "category")


def language_set(labels: DataFrame):
    """Scalar sorted array of the languages in the label table."""
    return labels.agg(F.array_sort(F.collect_set("lang"))).scalar()


def label_lookup(values: DataFrame, labels: DataFrame, kind: str = "category",
                 column: str = "category") -> DataFrame:
    """Every value of ``column`` in every language: ``lang, <column>, label, listed``.

    ``label`` is the label of that exact key in that language, else the
    value itself; ``listed`` tells whether a label was found.
    """
    vals = values.select(column).filter(F.col(column).isNotNull()).distinct()
    per_lang = vals.select(F.explode(language_set(labels)).alias("lang"), column)
    names = (labels.filter(F.col("kind") == kind)
             .select("lang", F.col("key").alias(column), F.col("label").alias("_label")))
    return (per_lang.join(names, ["lang", column], "left")
            .select("lang", column, F.coalesce("_label", column).alias("label"),
                    F.col("_label").isNotNull().alias("listed")))


def labelled_listed(labels: DataFrame, kind: str) -> DataFrame:
    """``lang, key, label, position`` of listed keys, one row per language and key."""
    positions = listed_keys(labels, kind)
    per_lang = positions.select(F.explode(language_set(labels)).alias("lang"), "key", "position")
    names = labels.filter(F.col("kind") == kind).select("lang", "key", "label")
    return (per_lang.join(names, ["lang", "key"], "left")
            .select("lang", "key", F.coalesce("label", "key").alias("label"), "position"))


def text_slugs(texts: DataFrame, column: str = "text") -> DataFrame:
    """``text, slug`` for the distinct non-null texts of ``column``."""
    return (texts.select(F.col(column).alias("text")).filter(F.col("text").isNotNull())
            .distinct().select("text", slug("text").alias("slug")))


# Reference SQL (DuckDB) of the label lookups.
CATEGORY_LABEL_LOOKUP_SQL = """
WITH cats AS (SELECT DISTINCT category FROM crime_reports WHERE category IS NOT NULL),
     langs AS (SELECT DISTINCT lang FROM display_labels),
     names AS (SELECT DISTINCT lang, key, label FROM display_labels WHERE kind = 'category')
SELECT l.lang, c.category, coalesce(n.label, c.category) AS label, n.label IS NOT NULL AS listed
FROM langs l CROSS JOIN cats c LEFT JOIN names n ON n.lang = l.lang AND n.key = c.category
"""

CATEGORY_SLUGS_SQL = """
WITH texts AS (SELECT category AS text FROM crime_reports WHERE category IS NOT NULL
               UNION SELECT label FROM display_labels)
SELECT text, replace(replace(replace(replace(replace(lower(text), '/', ''), '  ', ' '),
                                     ' ', '_'), 'à', 'a'), 'é', 'e') AS slug
FROM texts
"""


def slug_name(name: str) -> str:
    """The slug rule applied to a column name (lower-case, no "/", single
    spaces, "_" for spaces, "à" to "a", "é" to "e")."""
    s = name.lower().replace("/", "").replace("  ", " ").replace(" ", "_")
    return s.replace("à", "a").replace("é", "e")


def slug_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its slug."""
    return df.toDF(*[slug_name(c) for c in df.columns])


def listed_category_keys(labels: DataFrame) -> list[str]:
    """The listed categories in display order: the columns of a wide table."""
    keys = (labels.filter((F.col("kind") == "category") & F.col("key").isNotNull())
            .groupBy("key").agg(F.min("position").alias("position")).orderBy("position", "key"))
    return [r["key"] for r in keys.collect()]


def translate_columns(wide: DataFrame, labels: DataFrame, lang: str, combine=F.greatest) -> DataFrame:
    """Rename category columns of a wide table to their labels in ``lang``.

    The renaming map is read from the label table (one row per listed
    category); columns that are not listed categories keep their names.
    Categories with the same label, upper and lower case aside, become one
    column: ``combine`` makes its value from theirs (the largest by default).
    """
    names = {r["key"]: r["label"] for r in
             labels.filter((F.col("kind") == "category") & (F.col("lang") == lang))
             .select("key", "label").distinct().collect()}
    columns: dict[str, list[str]] = {}
    for c in wide.columns:
        columns.setdefault(names.get(c, c).lower(), []).append(c)
    return wide.select(*[
        (F.col(f"`{same[0]}`") if len(same) == 1 else combine(*[F.col(f"`{c}`") for c in same]))
        .alias(names.get(same[0], same[0])) for same in columns.values()])
