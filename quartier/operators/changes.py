"""Year-over-year change detection per zone and category.

The recent window runs from the ``months``-th first-of-month strictly
before G (the latest usable date) to G; the prior window from one year
before that start to ``months`` months later, both ends included. When G
is not the first of a month the two windows differ in length. Both
windows are counted in one pass: rows are filtered to the union of the
windows before the spatial join, and two conditional counts per zone and
category replace two joins. With ``months >= 12`` the windows overlap, so
the counts use two independent conditions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions.dates import prior_end, prior_start, recent_start
from quartier.functions.numbers import percent_change
from quartier.operators.filters import latest_usable_date
from quartier.operators.spatial import DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL
from quartier.operators.zones import matched_rows
from quartier.sqlref import USABLE_POINT, recent_start as recent_start_sql

# Defaults of the change test: window length, minimum change in percent,
# minimum base count.
MONTHS = 3
MIN_PCT = 20
MIN_BASE = 10


def _bounds(g, months: int) -> tuple:
    start = recent_start(g, months)
    lo = prior_start(start)
    return start, g, lo, prior_end(lo, months)


def window_bounds(g, months: int) -> list:
    """``recent_start, recent_end, prior_start, prior_end`` columns for latest date ``g``."""
    names = ["recent_start", "recent_end", "prior_start", "prior_end"]
    return [c.alias(n) for c, n in zip(_bounds(g, months), names)]


def change_window_bounds(incidents: DataFrame, max_months: int = 12) -> DataFrame:
    """Window bounds for every length from 1 to ``max_months`` months."""
    g = latest_usable_date(incidents)
    spark = incidents.sparkSession
    lengths = spark.range(1, max_months + 1).select(F.col("id").cast("int").alias("months"))
    return lengths.select(
        "months",
        F.add_months(F.trunc(F.date_sub(g, 1), "month"), 1 - F.col("months")).alias("recent_start"),
        g.alias("recent_end")).select(
        "months", "recent_start", "recent_end",
        F.add_months("recent_start", -12).alias("prior_start")).select(
        "months", "recent_start", "recent_end", "prior_start",
        F.add_months("prior_start", F.col("months")).alias("prior_end"))


def window_counts(incidents: DataFrame, zones: DataFrame, months: int = MONTHS,
                  tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Per zone and category: counts in the recent and the prior window, with bounds.

    Rows need a usable point, a category and a date; G is the latest date
    of such rows. Pairs with rows in either window appear.
    """
    rows = incidents.filter(F.col("event_date").isNotNull())
    g = latest_usable_date(rows, require_category=True)
    start, end, lo, hi = _bounds(g, months)
    in_recent = F.col("event_date").between(start, end)
    in_prior = F.col("event_date").between(lo, hi)
    windowed = rows.filter(in_recent | in_prior)
    matched = matched_rows(windowed, zones, tile_size)
    return (matched.groupBy("zone_id", "category")
            .agg(F.count_if(in_recent).alias("recent_count"),
                 F.count_if(in_prior).alias("prior_count"))
            .select("zone_id", "category", "recent_count", "prior_count",
                    *window_bounds(g, months)))


def period_pair_counts(counts: DataFrame) -> DataFrame:
    """Pairs present in both windows: ``zone_id, category, recent_count, prior_count``."""
    return (counts.filter((F.col("recent_count") >= 1) & (F.col("prior_count") >= 1))
            .select("zone_id", "category", "recent_count", "prior_count"))


def significant_changes(counts: DataFrame, min_pct: float = MIN_PCT,
                        min_base: int = MIN_BASE, base: str = "prior") -> DataFrame:
    """Pairs whose count changed by at least ``min_pct`` percent against the base.

    ``base='prior'`` compares the recent count with the year-earlier one;
    ``base='recent'`` compares the year-earlier count with the recent one.
    The threshold is tested exactly on integers
    (``|value - base| * 100 >= min_pct * base``), so 12 against 10 passes
    at 20 %. Both counts must be non-zero and the base at least
    ``min_base``. ``pct_change`` is unrounded.
    """
    if base == "prior":
        value, ref = F.col("recent_count"), F.col("prior_count")
    elif base == "recent":
        value, ref = F.col("prior_count"), F.col("recent_count")
    else:
        raise ValueError("base must be 'prior' or 'recent'")
    keep = ((F.col("recent_count") >= 1) & (F.col("prior_count") >= 1) & (ref >= min_base)
            & (F.abs(value - ref) * 100 >= F.lit(min_pct) * ref))
    return counts.filter(keep).withColumn("pct_change", percent_change(value, ref))


def change_map(zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Flagged zones x flagged categories: ``zone_id, rings, category, pct_change``.

    A zone and category pair that was not flagged gets 0.
    """
    flagged_zones = changes.select("zone_id").distinct()
    categories = changes.agg(F.array_sort(F.collect_set("category"))).scalar()
    grid = (zones.join(flagged_zones, "zone_id", "left_semi")
            .select("zone_id", "rings", F.explode(categories).alias("category")))
    return (grid.join(changes.select("zone_id", "category", "pct_change"),
                      ["zone_id", "category"], "left")
            .select("zone_id", "rings", "category",
                    F.coalesce("pct_change", F.lit(0.0)).alias("pct_change")))


def citywide_changes(incidents: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per category, city-wide counts of the recent and the year-earlier window.

    Coordinates play no part; G is the latest date of rows with a category.
    ``pct_change`` is null when the prior count is 0.
    """
    rows = incidents.filter(F.col("category").isNotNull() & F.col("event_date").isNotNull())
    g = rows.agg(F.max("event_date")).scalar()
    start, end, lo, hi = _bounds(g, months)
    return (rows.groupBy("category")
            .agg(F.count_if(F.col("event_date").between(start, end)).alias("recent_count"),
                 F.count_if(F.col("event_date").between(lo, hi)).alias("prior_count"))
            .withColumn("pct_change", percent_change("recent_count", "prior_count")))


# Reference SQL (DuckDB) of the change windows and tests.
CHANGE_WINDOW_BOUNDS_SQL = f"""
WITH g AS (SELECT max(event_date) AS g FROM crime_reports WHERE {USABLE_POINT}),
starts AS (SELECT CAST(m AS INTEGER) AS months, {recent_start_sql("g", "m")} AS recent_start,
                  g AS recent_end
           FROM g, (SELECT unnest(range(1, 13)) AS m))
SELECT months, recent_start, recent_end,
       CAST(recent_start - INTERVAL 1 YEAR AS DATE) AS prior_start,
       CAST(recent_start - INTERVAL 1 YEAR + to_months(months) AS DATE) AS prior_end
FROM starts
"""

_WINDOW_COUNTS = f"""WITH {ZONE_MEMBERSHIP_SQL},
g AS (SELECT max(event_date) AS g FROM usable
      WHERE category IS NOT NULL AND event_date IS NOT NULL),
bounds AS (SELECT {recent_start_sql("g", 3)} AS recent_start, g AS recent_end,
                  CAST({recent_start_sql("g", 3)} - INTERVAL 1 YEAR AS DATE) AS prior_start,
                  CAST({recent_start_sql("g", 3)} - INTERVAL 1 YEAR + INTERVAL 3 MONTH AS DATE)
                      AS prior_end
           FROM g),
counts AS (
    SELECT zone_id, category,
           count(*) FILTER (WHERE event_date BETWEEN recent_start AND recent_end) AS recent_count,
           count(*) FILTER (WHERE event_date BETWEEN prior_start AND prior_end) AS prior_count,
           any_value(recent_start) AS recent_start, any_value(recent_end) AS recent_end,
           any_value(prior_start) AS prior_start, any_value(prior_end) AS prior_end
    FROM matched, bounds
    WHERE category IS NOT NULL AND event_date IS NOT NULL
    GROUP BY zone_id, category
)"""

PERIOD_PAIR_COUNTS_SQL = f"""{_WINDOW_COUNTS}
SELECT zone_id, category, recent_count, prior_count FROM counts
WHERE recent_count >= 1 AND prior_count >= 1
"""

YOY_CHANGES_SQL = f"""{_WINDOW_COUNTS}
SELECT zone_id, category, recent_count, prior_count,
       (CAST(recent_count AS DOUBLE) / prior_count - 1) * 100 AS pct_change,
       recent_start, recent_end, prior_start, prior_end
FROM counts
WHERE recent_count >= 1 AND prior_count >= 10
  AND abs(recent_count - prior_count) * 100 >= 20 * prior_count
"""

YOY_CHANGES_RECENT_BASE_SQL = f"""{_WINDOW_COUNTS}
SELECT zone_id, category, recent_count, prior_count,
       (CAST(prior_count AS DOUBLE) / recent_count - 1) * 100 AS pct_change
FROM counts
WHERE prior_count >= 1 AND recent_count >= 10
  AND abs(prior_count - recent_count) * 100 >= 20 * recent_count
"""

YOY_CHANGE_MAP_SQL = f"""{_WINDOW_COUNTS},
flagged AS (SELECT zone_id, category,
                   (CAST(recent_count AS DOUBLE) / prior_count - 1) * 100 AS pct_change
            FROM counts
            WHERE recent_count >= 1 AND prior_count >= 10
              AND abs(recent_count - prior_count) * 100 >= 20 * prior_count)
SELECT z.zone_id, z.rings, k.category, coalesce(f.pct_change, 0.0) AS pct_change
FROM hex_zones z
JOIN (SELECT DISTINCT zone_id FROM flagged) fz ON fz.zone_id = z.zone_id
CROSS JOIN (SELECT DISTINCT category FROM flagged) k
LEFT JOIN flagged f ON f.zone_id = z.zone_id AND f.category = k.category
"""

CITYWIDE_YOY_CHANGES_SQL = f"""
WITH rows AS (SELECT * FROM crime_reports WHERE category IS NOT NULL AND event_date IS NOT NULL),
g AS (SELECT max(event_date) AS g FROM rows),
bounds AS (SELECT {recent_start_sql("g", 3)} AS rs, g AS re,
                  CAST({recent_start_sql("g", 3)} - INTERVAL 1 YEAR AS DATE) AS ps,
                  CAST({recent_start_sql("g", 3)} - INTERVAL 1 YEAR + INTERVAL 3 MONTH AS DATE) AS pe
           FROM g),
counts AS (SELECT category,
                  count(*) FILTER (WHERE event_date BETWEEN rs AND re) AS recent_count,
                  count(*) FILTER (WHERE event_date BETWEEN ps AND pe) AS prior_count
           FROM rows, bounds GROUP BY category)
SELECT category, recent_count, prior_count,
       CASE WHEN prior_count = 0 THEN NULL
            ELSE (CAST(recent_count AS DOUBLE) / prior_count - 1) * 100 END AS pct_change
FROM counts
"""


def change_pivot(changes: DataFrame, categories: list[str]) -> DataFrame:
    """One row per flagged zone, one percent-change column per category (null where not flagged)."""
    return changes.groupBy("zone_id").pivot("category", categories).agg(F.max("pct_change"))


def largest_change(*changes: Column) -> Column:
    """The change furthest from zero, ignoring nulls."""
    first, *others = changes
    for c in others:
        first = F.when(first.isNull() | (F.abs(c) > F.abs(first)), c).otherwise(first)
    return first
