"""Gap-free monthly and weekly series per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.dates import month_cutoff, period_end, period_label, period_steps
from quartier.functions.numbers import zero_fill
from quartier.sqlref import month_cutoff as month_cutoff_sql, week_end


def time_series(daily: DataFrame, period: str) -> DataFrame:
    """Counts per category and period, with every period of the span present.

    ``daily`` is the reduction of ``counts.daily_counts``. Labels are
    period ends: month ends, or Sundays for Monday-to-Sunday weeks.

    * ``month``: rows up to the last complete month end of the table are
      kept; the span runs from the earliest kept month to that cutoff.
    * ``week``: all dated rows are kept and the partial last week stays;
      only rows with a recorded shift are counted.

    Every category among the kept rows gets every period of the span, with
    0 where it has no rows. Returns ``category, period_end, incidents``.
    """
    dated = daily.filter(F.col("event_date").isNotNull())
    if period == "month":
        # The cutoff follows the latest date of the whole table.
        cutoff = month_cutoff(dated.agg(F.max("event_date")).scalar())
        dated = dated.filter(F.col("category").isNotNull())
        kept = dated.filter(F.col("event_date") <= cutoff)
        measure = F.col("incidents")
        last = cutoff
    elif period == "week":
        kept = dated.filter(F.col("category").isNotNull())
        measure = F.when(F.col("shift").isNotNull(), F.col("incidents")).otherwise(0)
        last = kept.agg(F.max("event_date")).scalar()
    else:
        raise ValueError(f"period must be 'month' or 'week', got {period!r}")
    first = kept.agg(F.min("event_date")).scalar()
    counts = (kept.groupBy("category", period_end("event_date", period).alias("period_end"))
              .agg(F.sum(measure).alias("n")))
    grid = (kept.select("category").distinct()
            .select("category", F.explode(period_steps(first, last, period)).alias("step"))
            .select("category", period_label("step", period).alias("period_end")))
    return (grid.join(counts, ["category", "period_end"], "left")
            .select("category", "period_end", zero_fill("n").alias("incidents")))


# Reference SQL (DuckDB) of the series.
MONTHLY_SERIES_SQL = f"""
WITH cutoff AS (SELECT {month_cutoff_sql("max(event_date)")} AS c FROM crime_reports),
kept AS (SELECT * FROM crime_reports WHERE category IS NOT NULL AND event_date IS NOT NULL
         AND event_date <= (SELECT c FROM cutoff)),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM (SELECT unnest(generate_series(
                     CAST(date_trunc('month', (SELECT min(event_date) FROM kept)) AS TIMESTAMP),
                     CAST(date_trunc('month', (SELECT c FROM cutoff)) AS TIMESTAMP),
                     INTERVAL 1 MONTH)) AS m)),
counts AS (SELECT category, last_day(event_date) AS month_end, count(*) AS n FROM kept GROUP BY ALL)
SELECT c.category, m.month_end, coalesce(n.n, 0) AS incidents
FROM (SELECT DISTINCT category FROM kept) c CROSS JOIN months m
LEFT JOIN counts n ON n.category = c.category AND n.month_end = m.month_end
"""

WEEKLY_SERIES_SQL = f"""
WITH kept AS (SELECT * FROM crime_reports WHERE category IS NOT NULL AND event_date IS NOT NULL),
weeks AS (SELECT CAST(w AS DATE) AS week_end
          FROM (SELECT unnest(generate_series(
                    CAST({week_end("(SELECT min(event_date) FROM kept)")} AS TIMESTAMP),
                    CAST({week_end("(SELECT max(event_date) FROM kept)")} AS TIMESTAMP),
                    INTERVAL 7 DAY)) AS w)),
counts AS (SELECT category, {week_end("event_date")} AS week_end, count(shift) AS n
           FROM kept GROUP BY ALL)
SELECT c.category, w.week_end, coalesce(n.n, 0) AS incidents
FROM (SELECT DISTINCT category FROM kept) c CROSS JOIN weeks w
LEFT JOIN counts n ON n.category = c.category AND n.week_end = w.week_end
"""
