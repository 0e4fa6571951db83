"""Time-of-day breakdowns per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.numbers import percent, zero_fill
from quartier.sqlref import tenths

# Listed time-of-day shifts, in display order (day, evening, night).
SHIFTS = ["jour", "soir", "nuit"]


def shift_crosstab(daily: DataFrame, shifts: list[str] = SHIFTS) -> DataFrame:
    """``category`` plus one count column per listed shift.

    Only categories with at least one row in a listed shift appear; other
    shift values (null, other case) count nowhere.
    """
    counted = daily.filter(F.col("category").isNotNull() & F.col("shift").isin(shifts))
    wide = counted.groupBy("category").pivot("shift", shifts).agg(F.sum("incidents"))
    return wide.select("category", *[zero_fill(s).alias(s) for s in shifts])


def shares_by_shift(counted: DataFrame, keys: list[str], shifts: list[str] = SHIFTS) -> DataFrame:
    """``keys, shift, incidents, share``: every listed shift of every group with counted rows.

    Each group's shifts are summed side by side in one aggregate, then laid
    out as rows, so the input is read once.
    """
    cells = F.array(*[F.struct(F.lit(s).alias("shift"), F.sum(
        F.when(F.col("shift") == s, F.col("incidents")).otherwise(0)).alias("incidents")) for s in shifts])
    groups = (counted.filter(F.col("shift").isin(shifts)).groupBy(*keys)
              .agg(F.sum("incidents").alias("total"), cells.alias("cells")))
    return (groups.select(*keys, "total", F.inline("cells"))
            .select(*keys, "shift", "incidents", percent("incidents", "total").alias("share")))


def shift_share(daily: DataFrame, shifts: list[str] = SHIFTS) -> DataFrame:
    """Each listed shift's percentage of its category's counted rows, to 1 decimal."""
    return shares_by_shift(daily.filter(F.col("category").isNotNull()), ["category"], shifts)


# Reference SQL (DuckDB) of the shift breakdowns.
SHIFT_CROSSTAB_SQL = """
SELECT category, count(*) FILTER (WHERE shift = 'jour') AS jour,
       count(*) FILTER (WHERE shift = 'soir') AS soir,
       count(*) FILTER (WHERE shift = 'nuit') AS nuit
FROM crime_reports
WHERE category IS NOT NULL AND shift IN ('jour', 'soir', 'nuit')
GROUP BY category
"""

SHIFT_SHARE_SQL = f"""
WITH counted AS (SELECT category, shift, count(*) AS n FROM crime_reports
                 WHERE category IS NOT NULL AND shift IN ('jour', 'soir', 'nuit') GROUP BY ALL),
totals AS (SELECT category, sum(n) AS total FROM counted GROUP BY category),
grid AS (SELECT t.*, s.shift FROM totals t
         CROSS JOIN (SELECT unnest(['jour', 'soir', 'nuit']) AS shift) s)
SELECT g.category, g.shift, coalesce(c.n, 0) AS incidents,
       {tenths("100 * coalesce(c.n, 0)", "g.total")} AS share
FROM grid g LEFT JOIN counted c USING (category, shift)
"""
