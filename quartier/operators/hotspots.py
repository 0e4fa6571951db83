"""Clusters of incidents across neighbouring zones.

Zones are neighbours when their outer rings share an edge. The neighbour graph
comes from an equi-join on the edges themselves, so no zone is compared with
all others, and clusters are the connected components of the zones that stand
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.operators.components import connected_components
from quartier.operators.sizing import broadcast_if_small
from quartier.operators.spatial import ZONE_MEMBERSHIP_SQL
from quartier.session import materialize

MIN_SCORE = 1.96


def zone_neighbours(zones: DataFrame) -> DataFrame:
    """``zone_id, neighbour`` for zones whose outer rings share two consecutive positions."""
    outer = F.coalesce(F.get("rings", F.lit(0)), F.array())
    edges = zones.select("zone_id", F.explode(F.arrays_zip(
        F.slice(outer, 1, F.greatest(F.size(outer) - 1, F.lit(0))).alias("p"),
        F.slice(outer, 2, F.greatest(F.size(outer) - 1, F.lit(0))).alias("q"))).alias("e"))
    edges = edges.select("zone_id", F.least("e.p", "e.q").alias("p"), F.greatest("e.p", "e.q").alias("q")).distinct()
    return (edges.join(edges.withColumnRenamed("zone_id", "neighbour"), ["p", "q"])
            .filter("zone_id <> neighbour").select("zone_id", "neighbour").distinct())


def zone_hotspots(zones: DataFrame, cells: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Score every zone and category, and join neighbouring zones that stand out into areas.

    ``cells`` holds ``zone_id, category, incidents`` of occupied cells. The
    score is the standardized sum of a zone's and its neighbours' incidents
    against what the category's mean over all zones lets expect; it is null
    where it is undefined, as in a category that is equal everywhere. Zones
    with a score of ``min_score`` or more that are linked through such
    neighbours form one area, named by its smallest ``zone_id``. Returns
    ``zone_id, category, incidents, z_score, area_id`` for every zone and every
    category of ``cells``.
    """
    neighbours = materialize(zone_neighbours(zones))
    # Counts reach the zone itself and its neighbours; only occupied cells are copied.
    around = neighbours.unionByName(zones.select("zone_id", F.col("zone_id").alias("neighbour")))
    sums = (cells.join(around, "zone_id").groupBy(F.col("neighbour").alias("zone_id"), "category")
            .agg(F.sum("incidents").alias("around")))
    size = zones.select("zone_id").join(
        neighbours.groupBy("zone_id").agg(F.count(F.lit(1)).alias("k")), "zone_id", "left").selectExpr(
        "zone_id", "1D + coalesce(k, 0) AS k")
    n = zones.agg(F.count(F.lit(1)).cast("double")).scalar()
    # Sums of whole numbers are exact, so a category that is equal everywhere has no spread at all.
    square = F.col("incidents").cast("decimal(19)") * F.col("incidents")
    spread = broadcast_if_small(materialize(cells.groupBy("category").agg(
        F.sum("incidents").alias("total"), F.sum(square).alias("squares")).select(
        "category", (F.col("total") / n).alias("m"),
        (F.sqrt((n * F.col("squares") - F.col("total").cast("double") * F.col("total")).cast("double")) / n).alias("s"))))
    scores = materialize(
        size.crossJoin(spread).join(cells, ["zone_id", "category"], "left").join(sums, ["zone_id", "category"], "left")
        .withColumn("n", n)
        .selectExpr("zone_id", "category", "CAST(coalesce(incidents, 0) AS BIGINT) AS incidents",
                    "try_divide(coalesce(around, 0) - k * m, s * sqrt(try_divide(k * (n - k), n - 1))) AS z_score"))
    hot = scores.filter(F.col("z_score") >= min_score).select("category", "zone_id")
    links = (hot.join(neighbours, "zone_id").join(hot.withColumnRenamed("zone_id", "neighbour"), ["category", "neighbour"])
             .select(F.struct("category", "zone_id").alias("a"), F.struct("category", F.col("neighbour").alias("zone_id")).alias("b")))
    areas = connected_components(links).select("node.category", "node.zone_id", F.col("component.zone_id").alias("area"))
    return (scores.join(areas, ["category", "zone_id"], "left")
            .select("zone_id", "category", "incidents", "z_score",
                    F.when(F.col("z_score") >= min_score, F.coalesce("area", "zone_id")).alias("area_id")))


# Reference SQL (DuckDB): all pairs of zones with a common edge, and areas by search from every zone.
ZONE_HOTSPOTS_SQL = f"""WITH RECURSIVE {ZONE_MEMBERSHIP_SQL},
cells AS (SELECT zone_id, category, count(*) AS incidents FROM matched WHERE category IS NOT NULL GROUP BY ALL),
outer_edges AS (
    SELECT zone_id, least(rings[1][i], rings[1][i + 1]) AS p, greatest(rings[1][i], rings[1][i + 1]) AS q
    FROM (SELECT zone_id, rings, unnest(range(1, len(rings[1]))) AS i FROM hex_zones)
),
neighbours AS (SELECT DISTINCT a.zone_id AS a, b.zone_id AS b FROM outer_edges a JOIN outer_edges b USING (p, q)
               WHERE a.zone_id <> b.zone_id),
x AS (SELECT z.zone_id, c.category, coalesce(n.incidents, 0) AS x
      FROM hex_zones z CROSS JOIN (SELECT DISTINCT category FROM cells) c
      LEFT JOIN cells n ON n.zone_id = z.zone_id AND n.category = c.category),
moments AS (SELECT category, avg(x) AS m, stddev_pop(x) AS s, count(*) AS n FROM x GROUP BY category),
around AS (SELECT zone_id, category, sum(x) AS t, count(*) AS k FROM (
               SELECT zone_id, category, x FROM x
               UNION ALL SELECT b, category, x FROM x JOIN neighbours ON a = zone_id) GROUP BY ALL),
scores AS (SELECT zone_id, category, x.x AS incidents,
                  CASE WHEN s > 0 AND n > k THEN (t - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z_score
           FROM x JOIN around USING (zone_id, category) JOIN moments USING (category)),
hot AS (SELECT category, zone_id FROM scores WHERE z_score >= {MIN_SCORE}),
reach AS (SELECT category, zone_id, zone_id AS other FROM hot
          UNION SELECT r.category, r.zone_id, n.b FROM reach r JOIN neighbours n ON n.a = r.other
          JOIN hot h ON h.category = r.category AND h.zone_id = n.b)
SELECT s.zone_id, s.category, s.incidents, s.z_score, r.area_id
FROM scores s LEFT JOIN (SELECT category, zone_id, min(other) AS area_id FROM reach GROUP BY ALL) r USING (category, zone_id)
"""
