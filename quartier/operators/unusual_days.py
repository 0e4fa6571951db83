"""Days on which a category had far more incidents than usual for the weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unusual_days(daily: DataFrame, weeks: int = 8, min_score: float = 3, min_pct: float = 20) -> DataFrame:
    """``category, event_date, incidents, expected`` of unusual days.

    ``daily`` has ``category, event_date, incidents``, one row per day with
    incidents. A day is expected to have the mean of the same weekday in the
    ``weeks`` weeks before, days without incidents being 0. It is unusual if
    it has at least ``min_score`` times the square root of that (of 1, if
    less) more, and at least ``min_pct`` percent more. The first ``weeks``
    weeks of the table are never judged.

    Every count is sent ahead to the days that it helps to judge, so no gap
    has to be filled and all days are judged side by side.
    """
    start = F.date_add(daily.agg(F.min("event_date")).scalar(), 7 * weeks)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    own, mean = F.col("incidents"), F.col("expected")
    return (daily.select("category", "event_date", "incidents", ahead.alias("_week"))
            .groupBy("category", F.expr("date_add(event_date, 7 * _week)").alias("event_date"))
            .agg(F.sum(F.when(F.col("_week") == 0, own).otherwise(0)).alias("incidents"),
                 (F.sum(F.when(F.col("_week") > 0, own).otherwise(0)) / weeks).alias("expected"))
            .filter((F.col("event_date") >= start) & (own > 0)
                    & (own - mean >= min_score * F.sqrt(F.greatest(mean, F.lit(1.0))))
                    & ((own - mean) * 100 >= min_pct * mean)))


# Reference SQL (DuckDB), over a grid of all days.
UNUSUAL_DAYS_SQL = """
WITH counts AS (SELECT category, event_date, count(*) AS n FROM crime_reports
                WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(CAST(min(event_date) AS TIMESTAMP), CAST(max(event_date) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS event_date FROM counts),
filled AS (SELECT c.category, d.event_date, coalesce(n, 0) AS x
           FROM (SELECT DISTINCT category FROM counts) c CROSS JOIN days d LEFT JOIN counts USING (category, event_date)),
judged AS (SELECT *, avg(x) OVER w AS m, count(*) OVER w AS k FROM filled
           WINDOW w AS (PARTITION BY category, dayofweek(event_date) ORDER BY event_date
                        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT category, event_date, x AS incidents, m AS expected FROM judged
WHERE k = 8 AND x - m >= 3 * sqrt(greatest(m, 1)) AND (x - m) * 100 >= 20 * m
"""
