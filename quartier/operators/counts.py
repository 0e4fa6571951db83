"""Whole-table aggregates: category totals, first appearance, dates, averages.

Most chart numbers come from one reduction of the incident table to counts
per day, category and shift (``daily_counts``). That table is bounded by
days x categories x shifts whatever the number of incidents, so everything
downstream of it is cheap, and one scan of the large table serves every
chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.dates import month_cutoff, periods_spanned
from quartier.functions.geometry import usable_point
from quartier.functions.numbers import ratio, round_half_even
from quartier.sqlref import USABLE_POINT, month_cutoff as month_cutoff_sql, tenths, week_end


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Reduce incidents to ``event_date, category, shift, incidents, first_row_id``.

    A null date, category or shift forms its own group, so totals that
    include undated rows, and calendar bounds that include uncategorized
    rows, can still be taken from this table. ``first_row_id`` is the smallest ``row_id`` of
    the group, which gives first appearance in file order.
    """
    return (incidents.groupBy("event_date", "category", "shift")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.min("row_id").alias("first_row_id")))


def categorized(daily: DataFrame) -> DataFrame:
    """The groups of ``daily`` with a category."""
    return daily.filter(F.col("category").isNotNull())


def category_counts(daily: DataFrame) -> DataFrame:
    """``category, incidents`` over the whole table, undated rows and repeats included."""
    return categorized(daily).groupBy("category").agg(F.sum("incidents").cast("bigint").alias("incidents"))


def first_seen(daily: DataFrame) -> DataFrame:
    """``category, incidents, first_row_id`` for every non-null category."""
    return (categorized(daily).groupBy("category")
            .agg(F.sum("incidents").cast("bigint").alias("incidents"),
                 F.min("first_row_id").alias("first_row_id")))


def distinct_categories(daily: DataFrame) -> DataFrame:
    """Categories in order of first appearance: ``category, first_row_id, position``.

    The ranking window runs over one row per category, a set bounded by
    the category vocabulary.
    """
    firsts = first_seen(daily)
    order = Window.orderBy("first_row_id", "category")
    return firsts.select("category", "first_row_id",
                         (F.row_number().over(order) - 1).cast("int").alias("position"))


def category_drift(daily: DataFrame, listed: DataFrame) -> DataFrame:
    """Categories in the data but not listed, and listed ones absent from the data.

    ``listed`` has a ``category`` column. Returns ``category, status,
    incidents, first_row_id`` with status ``unlisted`` or ``absent``.
    """
    found = first_seen(daily)
    keys = listed.select("category").distinct()
    unlisted = (found.join(keys, "category", "left_anti")
                .select("category", F.lit("unlisted").alias("status"),
                        "incidents", "first_row_id"))
    absent = (keys.join(found.select("category"), "category", "left_anti")
              .select("category", F.lit("absent").alias("status"),
                      F.lit(0).cast("bigint").alias("incidents"),
                      F.lit(None).cast("bigint").alias("first_row_id")))
    return unlisted.unionByName(absent)


def latest_dates(incidents: DataFrame) -> DataFrame:
    """One row: ``latest_date, month_cutoff, latest_usable_date, earliest_date``.

    The latest date is the largest date whatever the file order; the
    cutoff is the last complete month end; the usable date only looks at
    rows with a usable point.
    """
    agg = incidents.agg(
        F.max("event_date").alias("latest_date"),
        F.max(F.when(usable_point(), F.col("event_date"))).alias("latest_usable_date"),
        F.min("event_date").alias("earliest_date"))
    return agg.select("latest_date", month_cutoff("latest_date").alias("month_cutoff"),
                      "latest_usable_date", "earliest_date")


def date_range(daily: DataFrame):
    """Scalar ``struct<first, last>`` of all non-null dates of ``daily``."""
    return daily.agg(F.struct(F.min("event_date").alias("first"),
                              F.max("event_date").alias("last"))).scalar()


def daily_average(daily: DataFrame) -> DataFrame:
    """Per category: total ÷ distinct dates present in the table, to 1 decimal."""
    days = daily.agg(F.count_distinct("event_date")).scalar()
    return (category_counts(daily)
            .select("category", "incidents", days.cast("bigint").alias("days"))
            .withColumn("daily_average", round_half_even(ratio("incidents", "days"), 1)))


def period_average(daily: DataFrame, period: str) -> DataFrame:
    """Per category: total ÷ months (or weeks) spanned by the table's dates.

    Periods are counted from the period of the earliest date to that of
    the latest, empty and partial ones included; totals include undated
    rows. Returns ``category, incidents, periods, average``.
    """
    span = date_range(daily)
    periods = periods_spanned(span["first"], span["last"], period)
    return (category_counts(daily)
            .select("category", "incidents", periods.alias("periods"))
            .withColumn("average", round_half_even(ratio("incidents", "periods"), 1)))


# Reference SQL (DuckDB) of the whole-table aggregates.
CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS incidents FROM crime_reports
WHERE category IS NOT NULL GROUP BY category
"""

DISTINCT_CATEGORIES_SQL = """
SELECT category, min(row_id) AS first_row_id,
       CAST(row_number() OVER (ORDER BY min(row_id)) - 1 AS INTEGER) AS position
FROM crime_reports WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_DRIFT_SQL = """
WITH found AS (SELECT category, count(*) AS incidents, min(row_id) AS first_row_id
               FROM crime_reports WHERE category IS NOT NULL GROUP BY category),
     listed AS (SELECT DISTINCT key AS category FROM display_labels WHERE kind = 'category')
SELECT category, 'unlisted' AS status, incidents, first_row_id FROM found
WHERE category NOT IN (SELECT category FROM listed)
UNION ALL
SELECT category, 'absent', 0, NULL FROM listed
WHERE category NOT IN (SELECT category FROM found)
"""

LATEST_DATE_SQL = f"""
SELECT max(event_date) AS latest_date, {month_cutoff_sql("max(event_date)")} AS month_cutoff,
       max(event_date) FILTER (WHERE {USABLE_POINT}) AS latest_usable_date,
       min(event_date) AS earliest_date
FROM crime_reports
"""

DAILY_AVERAGE_SQL = f"""
WITH days AS (SELECT count(DISTINCT event_date) AS days FROM crime_reports)
SELECT category, count(*) AS incidents, (SELECT days FROM days) AS days,
       {tenths("count(*)", "(SELECT days FROM days)")} AS daily_average
FROM crime_reports WHERE category IS NOT NULL GROUP BY category
"""

MONTHLY_AVERAGE_SQL = f"""
WITH span AS (SELECT datediff('month', date_trunc('month', min(event_date)),
                              date_trunc('month', max(event_date))) + 1 AS months
              FROM crime_reports)
SELECT category, count(*) AS incidents, (SELECT months FROM span) AS months,
       {tenths("count(*)", "(SELECT months FROM span)")} AS monthly_average
FROM crime_reports WHERE category IS NOT NULL GROUP BY category
"""

WEEKLY_AVERAGE_SQL = f"""
WITH span AS (SELECT datediff('day', {week_end("min(event_date)")},
                              {week_end("max(event_date)")}) // 7 + 1 AS weeks
              FROM crime_reports)
SELECT category, count(*) AS incidents, (SELECT weeks FROM span) AS weeks,
       {tenths("count(*)", "(SELECT weeks FROM span)")} AS weekly_average
FROM crime_reports WHERE category IS NOT NULL GROUP BY category
"""

DAILY_CATEGORY_SHIFT_COUNTS_SQL = """
SELECT event_date, category, shift, count(*) AS incidents FROM crime_reports
WHERE event_date IS NOT NULL AND category IS NOT NULL
GROUP BY event_date, category, shift
"""
