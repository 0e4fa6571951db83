"""Zone maps that correct plain counts: for residents, and for incidents without a place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.geometry import usable_point
from quartier.operators.sizing import broadcast_if_small
from quartier.operators.spatial import DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL, locate_points
from quartier.session import materialize


def _dense(zones: DataFrame, categories: DataFrame) -> DataFrame:
    # Every zone with every category; categories are bounded by their vocabulary.
    return zones.crossJoin(broadcast_if_small(categories))


def zone_risk(zones: DataFrame, cells: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents for every zone and category, plain and smoothed.

    ``zones`` has ``zone_id, pop``; ``cells`` holds ``zone_id, category,
    incidents`` of occupied cells. The smoothed rate is drawn towards the
    category's overall rate, the more the fewer residents a zone has and the
    less zones differ beyond chance (empirical Bayes with the method of
    moments). Zones whose population is null, NaN or not positive have no rates
    and take no part in the overall ones. Returns ``zone_id, category,
    incidents, rate, smoothed_rate``.
    """
    pop = F.when((F.col("pop") > 0) & ~F.isnan("pop"), F.col("pop"))
    rows = materialize(_dense(zones.select("zone_id", pop.alias("pop")), cells.select("category").distinct())
                       .join(cells, ["zone_id", "category"], "left")
                       .selectExpr("zone_id", "category", "pop", "CAST(coalesce(incidents, 0) AS BIGINT) AS x"))
    inhabited = rows.filter("pop IS NOT NULL")
    means = broadcast_if_small(inhabited.groupBy("category").agg(
        (F.sum("x") / F.sum("pop")).alias("m"), F.avg("pop").alias("mean_pop")))
    spread = inhabited.join(means, "category").groupBy("category", "m", "mean_pop").agg(
        F.expr("sum(pop * pow(x / pop - m, 2)) / sum(pop)").alias("s"))
    prior = broadcast_if_small(materialize(spread.selectExpr("category", "m", "greatest(0D, s - m / mean_pop) AS v")))
    weight = "if(v = 0, 0D, v / (v + m / pop))"
    return (rows.join(prior, "category", "left")
            .selectExpr("zone_id", "category", "x AS incidents", "1000 * x / pop AS rate",
                        f"if(pop IS NULL, NULL, 1000 * (m + {weight} * (x / pop - m))) AS smoothed_rate"))


def completed_zones(incidents: DataFrame, zones: DataFrame, tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Zone map that counts every incident with a category, also those without a place on the map.

    An incident in ``k`` overlapping zones adds ``1 / k`` to each. One that
    lies in no zone, or has no usable point, is spread over the zones in
    proportion to the placed incidents of its category and district, or of its
    category alone where there are none of that district. Categories without
    any placed incident are left out. Returns ``zone_id, category, placed,
    spread, incidents`` for every zone and remaining category; summed over the
    zones, ``incidents`` equals the category's rows.
    """
    ok = usable_point()
    rows = (incidents.filter(F.col("category").isNotNull())
            .select("category", "district", F.when(ok, F.col("lon")).alias("lon"), F.when(ok, F.col("lat")).alias("lat")))
    # One pass over the incidents; everything after it reads counts per category, district and zone.
    located = locate_points(rows, zones, tile_size).select(
        "category", "district", F.size("zone_ids").alias("k"), F.explode_outer("zone_ids").alias("zone_id"))
    counts = materialize(located.groupBy("category", "district", "zone_id", "k").agg(F.count(F.lit(1)).alias("n")))
    placed = materialize(counts.filter("zone_id IS NOT NULL").groupBy("category", "district", "zone_id")
                         .agg(F.expr("sum(n / k)").alias("placed")))
    by_district = placed.groupBy("category", "district").agg(F.sum("placed").alias("all_placed"))
    # Incidents to spread per district, and those that only their category can place.
    loose = (counts.filter("zone_id IS NULL").groupBy("category", "district").agg(F.sum("n").alias("n"))
             .join(by_district, ["category", "district"], "left"))
    near = (placed.join(loose.filter("all_placed IS NOT NULL"), ["category", "district"])
            .selectExpr("category", "zone_id", "n * placed / all_placed AS spread"))
    in_zone = placed.groupBy("category", "zone_id").agg(F.sum("placed").alias("placed"))
    pool = loose.filter("all_placed IS NULL").groupBy("category").agg(F.sum("n").alias("n"))
    total = placed.groupBy("category").agg(F.sum("placed").alias("all_placed"))
    far = (in_zone.join(broadcast_if_small(total.join(pool, "category")), "category")
           .selectExpr("category", "zone_id", "n * placed / all_placed AS spread"))
    spread = near.unionByName(far).groupBy("category", "zone_id").agg(F.sum("spread").alias("spread"))
    return (_dense(zones.select("zone_id"), total.select("category"))
            .join(in_zone, ["zone_id", "category"], "left").join(spread, ["zone_id", "category"], "left")
            .na.fill(0.0, ["placed", "spread"])
            .selectExpr("zone_id", "category", "placed", "spread", "placed + spread AS incidents"))


# Reference SQL (DuckDB).
ZONE_RISK_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
cells AS (SELECT zone_id, category, count(*) AS n FROM matched WHERE category IS NOT NULL GROUP BY ALL),
x AS (SELECT z.zone_id, c.category, coalesce(n.n, 0) AS x, CASE WHEN pop > 0 AND NOT isnan(pop) THEN pop END AS pop
      FROM hex_zones z CROSS JOIN (SELECT DISTINCT category FROM cells) c
      LEFT JOIN cells n ON n.zone_id = z.zone_id AND n.category = c.category),
m AS (SELECT category, sum(x) / sum(pop) AS m, avg(pop) AS mean_pop FROM x WHERE pop IS NOT NULL GROUP BY category),
v AS (SELECT category, m, greatest(0, sum(pop * pow(x / pop - m, 2)) / sum(pop) - m / mean_pop) AS v
      FROM x JOIN m USING (category) WHERE pop IS NOT NULL GROUP BY category, m, mean_pop)
SELECT zone_id, category, x AS incidents, 1000 * x / pop AS rate,
       CASE WHEN pop IS NOT NULL THEN 1000 * (m + CASE WHEN v = 0 THEN 0 ELSE v / (v + m / pop) END * (x / pop - m)) END
           AS smoothed_rate
FROM x LEFT JOIN v USING (category)
"""

COMPLETED_ZONES_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
places AS (SELECT row_id, zone_id, 1.0 / count(*) OVER (PARTITION BY row_id) AS part FROM membership),
rows AS (SELECT c.row_id, c.category, c.district, p.zone_id, p.part
         FROM crime_reports c LEFT JOIN places p USING (row_id) WHERE c.category IS NOT NULL),
placed AS (SELECT * FROM rows WHERE zone_id IS NOT NULL),
loose AS (SELECT r.row_id, r.category, r.district, EXISTS (
              SELECT 1 FROM placed p WHERE p.category = r.category AND p.district = r.district) AS known
          FROM rows r WHERE zone_id IS NULL),
kinds AS (SELECT category, CASE WHEN known THEN district END AS district, known, count(*) AS n FROM loose GROUP BY ALL),
weights AS (SELECT k.category, k.district, k.known, k.n, p.zone_id, sum(p.part) AS w
            FROM kinds k JOIN placed p ON p.category = k.category AND (NOT k.known OR p.district = k.district) GROUP BY ALL),
spread AS (SELECT category, zone_id, sum(n * w / total) AS spread FROM (
               SELECT *, sum(w) OVER (PARTITION BY category, district, known) AS total FROM weights) GROUP BY ALL),
own AS (SELECT category, zone_id, sum(part) AS placed FROM placed GROUP BY ALL)
SELECT z.zone_id, c.category, coalesce(o.placed, 0) AS placed, coalesce(s.spread, 0) AS spread,
       coalesce(o.placed, 0) + coalesce(s.spread, 0) AS incidents
FROM hex_zones z CROSS JOIN (SELECT DISTINCT category FROM placed) c
LEFT JOIN own o ON o.zone_id = z.zone_id AND o.category = c.category
LEFT JOIN spread s ON s.zone_id = z.zone_id AND s.category = c.category
"""
