"""Months in which a category reached its highest count for a year or more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.dates import month_cutoff
from quartier.functions.geometry import usable_point
from quartier.operators.spatial import DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL, point_in_zone_join
from quartier.session import materialize
from quartier.sqlref import month_cutoff as month_cutoff_sql


def record_months(incidents: DataFrame, zones: DataFrame, min_months: int = 12, min_count: int = 10,
                  tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """``zone_id, category, month_end, incidents, since`` of record months.

    A category has one series of monthly counts for the whole city (null
    ``zone_id``) and one per zone. A month is a record if it has at least
    ``min_count`` incidents and more than each of the ``min_months`` months
    before it; the table has to reach back that far. ``since`` is the latest
    earlier month with as many incidents, null if there is none.

    Rows are reduced to monthly counts first. Only months with incidents are
    kept: one without never beats another.
    """
    last = month_cutoff(incidents.agg(F.max("event_date")).scalar())
    dated = incidents.filter(F.col("category").isNotNull() & F.col("event_date").isNotNull())
    first = dated.agg(F.min("event_date")).scalar()

    def monthly(rows: DataFrame, zone) -> DataFrame:
        return (rows.filter(F.col("event_date") <= last)
                .groupBy(zone.alias("zone_id"), "category", F.last_day("event_date").alias("month_end"))
                .agg(F.count(F.lit(1)).alias("incidents")))

    located = point_in_zone_join(dated.filter(usable_point()).select("category", "event_date", "lon", "lat"), zones, tile_size)
    counts = materialize(monthly(dated, F.lit(None).cast("bigint")).union(monthly(located, F.col("zone_id"))))
    number = F.year("month_end") * 12 + F.month("month_end")
    series = Window.partitionBy("zone_id", "category").orderBy("_month")
    best = F.max("incidents").over(series.rangeBetween(-min_months, -1))
    reached = number - (F.year(first) * 12 + F.month(first)) >= min_months
    records = (counts.withColumn("_month", number).withColumn("_best", F.coalesce(best, F.lit(0)))
               .filter((F.col("incidents") >= min_count) & (F.col("incidents") > F.col("_best")) & reached))
    r, c = records.alias("r"), counts.alias("c")
    earlier = (F.col("r.zone_id").eqNullSafe(F.col("c.zone_id")) & (F.col("r.category") == F.col("c.category"))
               & (F.col("c.month_end") < F.col("r.month_end")) & (F.col("c.incidents") >= F.col("r.incidents")))
    return (r.join(c, earlier, "left").groupBy("r.zone_id", "r.category", "r.month_end", "r.incidents")
            .agg(F.max("c.month_end").alias("since")))


# Reference SQL (DuckDB), over a grid of all months.
RECORD_MONTHS_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
dated AS (SELECT * FROM crime_reports WHERE category IS NOT NULL AND event_date IS NOT NULL),
months AS (SELECT last_day(CAST(unnest(generate_series(
               CAST(date_trunc('month', (SELECT min(event_date) FROM dated)) AS TIMESTAMP),
               CAST((SELECT {month_cutoff_sql("max(event_date)")} FROM crime_reports) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end),
rows_in AS (SELECT -1 AS zone_id, category, event_date FROM dated
            UNION ALL SELECT zone_id, category, event_date FROM matched WHERE category IS NOT NULL AND event_date IS NOT NULL),
counts AS (SELECT zone_id, category, last_day(event_date) AS month_end, count(*) AS n FROM rows_in GROUP BY ALL),
filled AS (SELECT s.zone_id, s.category, m.month_end, coalesce(n, 0) AS n
           FROM (SELECT DISTINCT zone_id, category FROM counts) s CROSS JOIN months m
           LEFT JOIN counts USING (zone_id, category, month_end)),
judged AS (SELECT *, max(n) OVER w AS best, count(*) OVER w AS k FROM filled
           WINDOW w AS (PARTITION BY zone_id, category ORDER BY month_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT CASE WHEN zone_id >= 0 THEN zone_id END AS zone_id, category, month_end, n AS incidents,
       (SELECT max(f.month_end) FROM filled f WHERE f.zone_id = j.zone_id AND f.category = j.category
        AND f.month_end < j.month_end AND f.n >= j.n) AS since
FROM judged j WHERE k = 12 AND n >= 10 AND n > best
"""
