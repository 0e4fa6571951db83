"""Zone-level aggregates of located incidents.

"Matched rows" are incidents with a usable point and a category, paired
with every zone that strictly contains the point. All aggregates here are
partial (map-side) hash aggregates followed by a shuffle of the small
per-zone result, so a hot zone or a hot exact point never concentrates raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.geometry import usable_point
from quartier.functions.numbers import ratio, round_half_even, zero_fill
from quartier.operators.shifts import SHIFTS, shares_by_shift
from quartier.operators.sizing import broadcast_if_small
from quartier.operators.spatial import (DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL,
                                        point_in_zone_join)
from quartier.sqlref import month_cutoff, recent_start, tenths


def matched_rows(incidents: DataFrame, zones: DataFrame,
                 tile_size: float = DEFAULT_TILE_SIZE, **kwargs) -> DataFrame:
    """Incidents with a usable point and a non-null category, one row per containing zone."""
    rows = incidents.filter(usable_point() & F.col("category").isNotNull())
    return point_in_zone_join(rows, zones, tile_size, **kwargs)


def zone_category_counts(matched: DataFrame) -> DataFrame:
    """``zone_id, category, incidents`` for occupied cells only."""
    return matched.groupBy("zone_id", "category").agg(F.count(F.lit(1)).alias("incidents"))


def empty_zones(zones: DataFrame, counts: DataFrame) -> DataFrame:
    """Zones with no matched incident: ``zone_id, rings``."""
    occupied = counts.select("zone_id").distinct()
    return zones.join(occupied, "zone_id", "left_anti").select("zone_id", "rings")


def _category_set(counts: DataFrame):
    # The distinct categories of the counts as one sorted array. The set is
    # bounded by the category vocabulary, not by the data volume.
    return counts.agg(F.array_sort(F.collect_set("category"))).scalar()


def zone_heatmap(zones: DataFrame, counts: DataFrame) -> DataFrame:
    """Every zone with every category of ``counts``: ``zone_id, rings, category, incidents``.

    Cells without matches get 0, so zones without incidents appear with 0
    in every category.
    """
    grid = zones.select("zone_id", "rings",
                        F.explode(_category_set(counts)).alias("category"))
    return (grid.join(counts, ["zone_id", "category"], "left")
            .select("zone_id", "rings", "category",
                    zero_fill("incidents").alias("incidents")))


def zone_means(zones: DataFrame, counts: DataFrame) -> DataFrame:
    """Per category, matched rows summed over zones ÷ the number of zones, to 1 decimal."""
    n_zones = zones.agg(F.count(F.lit(1))).scalar()
    return (counts.groupBy("category")
            .agg(F.sum("incidents").alias("total"))
            .select("category", round_half_even(ratio("total", n_zones), 1).alias("mean_per_zone")))


def legend_range(counts: DataFrame) -> DataFrame:
    """One row: largest cell count and smallest cell count of at least 1."""
    return counts.agg(F.max("incidents").cast("bigint").alias("max_count"),
                      F.min(F.when(F.col("incidents") >= 1, F.col("incidents")))
                      .cast("bigint").alias("min_count"))


def top_zones(counts: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """Per listed category, the ``k`` zones with most incidents (ties: smaller zone_id).

    ``categories`` has a ``category`` column. Ranking runs per category over
    the already aggregated cells.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    listed = counts.join(categories.select("category").distinct(), "category", "left_semi")
    w = Window.partitionBy("category").orderBy(F.desc("incidents"), F.asc("zone_id"))
    return (listed.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "zone_id", "incidents"))


def zone_year_counts(matched: DataFrame) -> DataFrame:
    """``zone_id, category, year, incidents`` over rows with a date."""
    return (matched.filter(F.col("event_date").isNotNull())
            .groupBy("zone_id", "category", F.year("event_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def zone_monthly_series(matched: DataFrame, categories: DataFrame, cutoff) -> DataFrame:
    """``zone_id, category, month_end, incidents`` of listed categories up to ``cutoff``.

    Only months with at least one row appear (a sparse cube for an
    animated map).
    """
    kept = (matched.join(broadcast_if_small(categories.select("category").distinct()),
                         "category", "left_semi")
            .filter(F.col("event_date") <= cutoff))
    return (kept.groupBy("zone_id", "category", F.last_day("event_date").alias("month_end"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def zone_shift_share(matched: DataFrame, shifts: list[str] = SHIFTS) -> DataFrame:
    """Per zone and category with counted rows, each listed shift's share in percent."""
    return shares_by_shift(matched.withColumn("incidents", F.lit(1)), ["zone_id", "category"], shifts)


def distinct_locations(matched: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per zone: exact matched rows and approximate distinct ``(lon, lat)`` points.

    Uses HyperLogLog sketches merged across partitions, so the estimate
    needs no shuffle of the points themselves. A sketch lists its values
    while they are few, so small zones are counted almost exactly.
    """
    return (matched.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("lon", "lat"), F.lit(log_registers)))
                 .cast("bigint").alias("locations")))


def legend_quantiles(counts: DataFrame, categories: DataFrame,
                     quantiles=(0.2, 0.4, 0.6, 0.8), accuracy: int = 10_000) -> DataFrame:
    """Approximate class breaks of listed-category cell counts.

    ``percentile_approx`` returns values that occur among the cells, with a
    rank error of at most ``1 / accuracy`` of their number.
    """
    cells = counts.join(broadcast_if_small(categories.select("category").distinct()),
                        "category", "left_semi")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = cells.agg(F.percentile_approx("incidents", qs, accuracy).alias("v"))
    return (values.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(qs, F.col("i") + 1).alias("quantile"),
                    F.col("value").cast("bigint").alias("value")))


# Reference SQL (DuckDB) of the zone aggregates.
_CELLS = f"""WITH {ZONE_MEMBERSHIP_SQL},
cells AS (SELECT zone_id, category, count(*) AS incidents
          FROM matched WHERE category IS NOT NULL GROUP BY zone_id, category)"""

ZONE_CATEGORY_COUNTS_SQL = f"""{_CELLS}
SELECT zone_id, category, incidents FROM cells
"""

EMPTY_ZONES_SQL = f"""{_CELLS}
SELECT zone_id, rings FROM hex_zones WHERE zone_id NOT IN (SELECT zone_id FROM cells)
"""

ZONE_HEATMAP_SQL = f"""{_CELLS}
SELECT z.zone_id, z.rings, c.category, coalesce(n.incidents, 0) AS incidents
FROM hex_zones z CROSS JOIN (SELECT DISTINCT category FROM cells) c
LEFT JOIN cells n ON n.zone_id = z.zone_id AND n.category = c.category
"""

ZONE_MEANS_SQL = f"""{_CELLS}
SELECT category, {tenths("sum(incidents)", "(SELECT count(*) FROM hex_zones)")} AS mean_per_zone
FROM cells GROUP BY category
"""

LEGEND_RANGE_SQL = f"""{_CELLS}
SELECT max(incidents) AS max_count, min(incidents) FILTER (WHERE incidents >= 1) AS min_count
FROM cells
"""

TOP_ZONES_PER_CATEGORY_SQL = f"""{_CELLS},
ranked AS (
    SELECT category, zone_id, incidents,
           row_number() OVER (PARTITION BY category ORDER BY incidents DESC, zone_id) AS rank
    FROM cells
    WHERE category IN (SELECT key FROM display_labels WHERE kind = 'category')
)
SELECT category, CAST(rank AS INTEGER) AS rank, zone_id, incidents FROM ranked WHERE rank <= 10
"""

ZONE_YEAR_COUNTS_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL}
SELECT zone_id, category, CAST(year(event_date) AS INTEGER) AS year, count(*) AS incidents
FROM matched WHERE category IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
"""

ZONE_MONTHLY_SERIES_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
cutoff AS (SELECT {month_cutoff("max(event_date)")} AS c FROM crime_reports)
SELECT zone_id, category, last_day(event_date) AS month_end, count(*) AS incidents
FROM matched
WHERE category IN (SELECT key FROM display_labels WHERE kind = 'category')
  AND event_date <= (SELECT c FROM cutoff)
GROUP BY ALL
"""

ZONE_SHIFT_SHARE_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
counted AS (SELECT zone_id, category, shift, count(*) AS n FROM matched
            WHERE category IS NOT NULL AND shift IN ('jour', 'soir', 'nuit') GROUP BY ALL),
pairs AS (SELECT zone_id, category, sum(n) AS total FROM counted GROUP BY ALL),
grid AS (SELECT p.*, s.shift FROM pairs p
         CROSS JOIN (SELECT unnest(['jour', 'soir', 'nuit']) AS shift) s)
SELECT g.zone_id, g.category, g.shift, coalesce(c.n, 0) AS incidents,
       {tenths("100 * coalesce(c.n, 0)", "g.total")} AS share
FROM grid g LEFT JOIN counted c USING (zone_id, category, shift)
"""

RECENT_ZONE_HEATMAP_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
g AS (SELECT max(event_date) AS g FROM usable),
kept AS (SELECT * FROM matched, g
         WHERE category IS NOT NULL AND event_date BETWEEN {recent_start("g", 3)} AND g),
cells AS (SELECT zone_id, category, count(*) AS n FROM kept GROUP BY ALL)
SELECT z.zone_id, c.category, coalesce(n.n, 0) AS incidents
FROM hex_zones z CROSS JOIN (SELECT DISTINCT category FROM kept) c
LEFT JOIN cells n ON n.zone_id = z.zone_id AND n.category = c.category
"""


def zone_pivot(counts: DataFrame, categories: list[str]) -> DataFrame:
    """Wide form of zone cells: ``zone_id`` plus one count column per category (0 when none).

    Categories are given so the output columns are fixed and the pivot needs
    no extra pass to find its values. They must differ other than by case,
    as column names do.
    """
    wide = counts.groupBy("zone_id").pivot("category", categories).agg(F.sum("incidents"))
    return wide.select("zone_id", *[zero_fill(F.col(f"`{c}`")).alias(c) for c in categories])


def dense_zone_matrix(zones: DataFrame, counts: DataFrame, categories: list[str]) -> DataFrame:
    """Exactly one row per zone with its polygon and one count column per category."""
    wide = zone_pivot(counts, categories)
    return (zones.select("zone_id", "rings").join(wide, "zone_id", "left")
            .select("zone_id", "rings", *[zero_fill(F.col(f"`{c}`")).alias(c) for c in categories]))
