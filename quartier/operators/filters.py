"""Row filters: usable coordinates, complete months and change windows.

Scalar bounds (latest date, window starts) are scalar subqueries: Spark
computes them first as a small aggregate and applies them as literals, so
no table is joined to a one-row side and nothing passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.dates import month_cutoff, prior_end, prior_start, recent_start
from quartier.functions.geometry import MAX_LON, MIN_LAT, usable_point
from quartier.operators.sizing import broadcast_if_small
from quartier.sqlref import USABLE_POINT, month_cutoff as month_cutoff_sql
from quartier.sqlref import recent_start as recent_start_sql


def valid_coordinates(df: DataFrame, min_lat: float = MIN_LAT,
                      max_lon: float = MAX_LON) -> DataFrame:
    """Rows whose point is usable: ``lat > min_lat`` and ``lon < max_lon``, neither null nor NaN."""
    return df.filter(usable_point("lon", "lat", min_lat, max_lon))


def latest_date(df: DataFrame):
    """Scalar: the largest non-null ``event_date``."""
    return df.agg(F.max("event_date")).scalar()


def latest_usable_date(df: DataFrame, require_category: bool = False):
    """Scalar: the largest date among rows with a usable point (and a category if asked)."""
    rows = df.filter(usable_point())
    if require_category:
        rows = rows.filter(F.col("category").isNotNull())
    return rows.agg(F.max("event_date")).scalar()


def complete_months(df: DataFrame) -> DataFrame:
    """Rows dated up to the last complete month end of the table.

    The cutoff is the latest date when it ends its month, else the end of
    the month before.
    """
    cutoff = month_cutoff(latest_date(df))
    return df.filter(F.col("event_date") <= cutoff)


def trailing_window(df: DataFrame, months: int = 3) -> DataFrame:
    """Usable-point rows of the last ``months`` months, with the window bounds.

    The window starts on the ``months``-th first-of-month strictly before
    G, the latest usable date, and ends on G. When G is not the first of a
    month the window holds a partial month, and may be shorter or longer
    than the year-earlier window.
    """
    g = latest_usable_date(df)
    start = recent_start(g, months)
    return (df.filter(usable_point() & (F.col("event_date") >= start))
            .withColumn("recent_start", start)
            .withColumn("recent_end", g))


def prior_year_window(df: DataFrame, months: int = 3) -> DataFrame:
    """Usable-point rows of the same months one year before the trailing window.

    From ``recent_start - 1 year`` to that plus ``months`` months, both ends
    included. With ``months >= 12`` it overlaps the trailing window.
    """
    g = latest_usable_date(df)
    lo = prior_start(recent_start(g, months))
    hi = prior_end(lo, months)
    return (df.filter(usable_point() & F.col("event_date").between(lo, hi))
            .withColumn("prior_start", lo)
            .withColumn("prior_end", hi))


def known_category_rows(df: DataFrame, categories: DataFrame, shifts: DataFrame) -> DataFrame:
    """Rows of listed categories with display positions.

    ``categories`` and ``shifts`` are ``key, position`` tables of listed
    keys (dimension tables, broadcast when proven small). Returns ``row_id, category,
    category_position, shift, shift_position``; the shift position is null
    for a null or unlisted shift.
    """
    cats = broadcast_if_small(categories.select(F.col("key").alias("category"),
                                         F.col("position").alias("category_position")))
    shf = broadcast_if_small(shifts.select(F.col("key").alias("shift"),
                                    F.col("position").alias("shift_position")))
    return (df.join(cats, "category", "inner")
            .join(shf, "shift", "left")
            .select("row_id", "category", F.col("category_position").cast("int"),
                    "shift", F.col("shift_position").cast("int")))


# Reference SQL (DuckDB) of the row filters.
_INCIDENT_COLUMNS = "row_id, category, event_date, shift, district, lon, lat"

VALID_COORDINATES_SQL = f"""
SELECT {_INCIDENT_COLUMNS} FROM crime_reports WHERE {USABLE_POINT}
"""

COMPLETE_MONTHS_SQL = f"""
SELECT {_INCIDENT_COLUMNS} FROM crime_reports
WHERE event_date <= (SELECT {month_cutoff_sql("max(event_date)")} FROM crime_reports)
"""

TRAILING_WINDOW_SQL = f"""
WITH g AS (SELECT max(event_date) AS g FROM crime_reports WHERE {USABLE_POINT}),
bounds AS (SELECT {recent_start_sql("g", 3)} AS recent_start, g AS recent_end FROM g)
SELECT {_INCIDENT_COLUMNS}, recent_start, recent_end
FROM crime_reports, bounds
WHERE {USABLE_POINT} AND event_date >= recent_start
"""

PRIOR_YEAR_WINDOW_SQL = f"""
WITH g AS (SELECT max(event_date) AS g FROM crime_reports WHERE {USABLE_POINT}),
starts AS (SELECT CAST({recent_start_sql("g", 3)} - INTERVAL 1 YEAR AS DATE) AS prior_start
           FROM g),
bounds AS (SELECT prior_start, CAST(prior_start + INTERVAL 3 MONTH AS DATE) AS prior_end
           FROM starts)
SELECT {_INCIDENT_COLUMNS}, prior_start, prior_end
FROM crime_reports, bounds
WHERE {USABLE_POINT} AND event_date BETWEEN prior_start AND prior_end
"""

KNOWN_CATEGORY_ROWS_SQL = """
WITH cats AS (SELECT key, coalesce(min(position) FILTER (WHERE lang = 'fr'), min(position)) AS p
              FROM display_labels WHERE kind = 'category' GROUP BY key),
     shifts AS (SELECT key, coalesce(min(position) FILTER (WHERE lang = 'fr'), min(position)) AS p
                FROM display_labels WHERE kind = 'shift' GROUP BY key)
SELECT r.row_id, r.category, CAST(c.p AS INTEGER) AS category_position, r.shift,
       CAST(s.p AS INTEGER) AS shift_position
FROM crime_reports r JOIN cats c ON r.category = c.key LEFT JOIN shifts s ON r.shift = s.key
"""
