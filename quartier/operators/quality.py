"""Data checks on the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.geometry import MAX_LON, MIN_LAT, usable_point
from quartier.functions.numbers import zero_fill
from quartier.operators.sizing import broadcast_if_small
from quartier.operators.spatial import (DEFAULT_TILE_SIZE, ZONE_MEMBERSHIP_SQL, locate_points,
                                        point_in_zone_join)
from quartier.session import materialize

# Reasons a point stays off the map, in the order they are tested.
REJECT_REASONS = ["null", "nan", "out_of_area", "usable"]


def coordinate_reason(min_lat: float = MIN_LAT, max_lon: float = MAX_LON):
    """The first coordinate problem of a row, or ``usable``."""
    lon, lat = F.col("lon"), F.col("lat")
    return (F.when(lon.isNull() | lat.isNull(), "null")
            .when(F.isnan(lon) | F.isnan(lat), "nan")
            .when((lat <= min_lat) | (lon >= max_lon), "out_of_area")
            .otherwise("usable"))


def coordinate_rejects(incidents: DataFrame) -> DataFrame:
    """``reason, incidents`` for every reason, 0 when no row has it."""
    counts = incidents.groupBy(coordinate_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))
    reasons = incidents.sparkSession.createDataFrame(
        [(r,) for r in REJECT_REASONS], "reason string")
    return (reasons.join(counts, "reason", "left")
            .select("reason", zero_fill("n").alias("incidents")))


def repeated_rows(incidents: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``row_id``.

    Grouping treats nulls as equal and NaN as equal to NaN. Returns
    ``first_row_id, copies, category, event_date``; nothing is removed.
    Partial aggregation collapses copies before the shuffle, so a hot
    group costs no more than a cold one.
    """
    keys = [c for c in incidents.columns if c != "row_id"]
    return (incidents.groupBy(*keys)
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_row_id", "copies", "category", "event_date"))


def points_outside_zones(incidents: DataFrame, zones: DataFrame,
                         tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Usable points in no zone (edges included): ``row_id, category, event_date, lon, lat``."""
    located = locate_points(incidents.filter(usable_point()), zones, tile_size)
    return (located.filter(F.size("zone_ids") == 0)
            .select("row_id", "category", "event_date", "lon", "lat"))


def multi_zone_points(incidents: DataFrame, zones: DataFrame,
                      tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Usable points in two or more zones: ``row_id, zone_count, zone_ids`` (ascending)."""
    located = locate_points(incidents.filter(usable_point()), zones, tile_size)
    return (located.filter(F.size("zone_ids") >= 2)
            .select("row_id", F.size("zone_ids").cast("int").alias("zone_count"), "zone_ids"))


def zone_district_counts(located: DataFrame) -> DataFrame:
    """Per zone and police district: rows, the zone's total and its usual district.

    ``located`` has ``zone_id, district`` (one row per point and zone).
    Returns ``zone_id, district, incidents, zone_incidents, usual_district,
    usual_incidents`` over rows with a district; the usual district has the
    most rows, ties going to the lowest number. Partial aggregation reduces
    the rows before the shuffle, and the window then runs over one row per
    zone and district, so a zone holding most of the rows is no hot task.
    """
    counts = (located.filter(F.col("district").isNotNull())
              .groupBy("zone_id", "district").agg(F.count(F.lit(1)).alias("incidents")))
    zone = Window.partitionBy("zone_id")
    first = Window.partitionBy("zone_id").orderBy(F.desc("incidents"), "district")
    return counts.select(
        "zone_id", "district", "incidents",
        F.sum("incidents").over(zone).alias("zone_incidents"),
        F.first("district").over(first).alias("usual_district"),
        F.first("incidents").over(first).alias("usual_incidents"))


def district_zone_mismatch(incidents: DataFrame, zones: DataFrame,
                           tile_size: float = DEFAULT_TILE_SIZE) -> DataFrame:
    """Located incidents whose police district is not the usual one of their zone.

    A zone's usual district is the one most of its geolocated incidents
    report; a row reporting another district points at a geocoding or
    district-coding error, or at a zone straddling a district border (the
    shares tell which). Returns ``row_id, zone_id, district, usual_district,
    district_share, usual_share``, shares being fractions of the zone's rows
    with a district. A point in two zones is checked against each.

    The spatial join runs twice (once for the counts, once for the rows)
    rather than keeping every located row, and the per-zone-district table,
    bounded by zones times districts, is broadcast when proven small.
    """
    def located():
        rows = incidents.filter(usable_point() & F.col("district").isNotNull())
        return point_in_zone_join(rows, zones, tile_size).select("row_id", "zone_id", "district")

    stats = materialize(zone_district_counts(located())).filter(F.col("district") != F.col("usual_district"))
    return (located().join(broadcast_if_small(stats), ["zone_id", "district"], "inner")
            .select("row_id", "zone_id", "district", "usual_district",
                    (F.col("incidents") / F.col("zone_incidents")).alias("district_share"),
                    (F.col("usual_incidents") / F.col("zone_incidents")).alias("usual_share")))


# Reference SQL (DuckDB) of the data checks.
COORDINATE_REJECTS_SQL = """
WITH reasons AS (
    SELECT CASE WHEN lon IS NULL OR lat IS NULL THEN 'null'
                WHEN isnan(lon) OR isnan(lat) THEN 'nan'
                WHEN lat <= 45 OR lon >= -70 THEN 'out_of_area'
                ELSE 'usable' END AS reason
    FROM crime_reports)
SELECT r.reason, count(x.reason) AS incidents
FROM (SELECT unnest(['null', 'nan', 'out_of_area', 'usable']) AS reason) r
LEFT JOIN reasons x ON x.reason = r.reason
GROUP BY r.reason
"""

REPEATED_INCIDENT_ROWS_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, category, event_date
FROM crime_reports
GROUP BY category, event_date, shift, district, lon, lat
HAVING count(*) >= 2
"""

POINTS_OUTSIDE_ZONES_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL}
SELECT row_id, category, event_date, lon, lat FROM usable
WHERE row_id NOT IN (SELECT row_id FROM membership)
"""

MULTI_ZONE_POINTS_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL}
SELECT row_id, CAST(count(*) AS INTEGER) AS zone_count, list_sort(list(zone_id)) AS zone_ids
FROM membership GROUP BY row_id HAVING count(*) >= 2
"""

DISTRICT_ZONE_MISMATCH_SQL = f"""WITH {ZONE_MEMBERSHIP_SQL},
located AS (SELECT row_id, zone_id, district FROM matched WHERE district IS NOT NULL),
zd AS (SELECT zone_id, district, count(*) AS n FROM located GROUP BY zone_id, district),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY zone_id) AS total,
                  row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, district) AS r
           FROM zd),
usual AS (SELECT zone_id, district AS usual_district, n AS usual_n, total FROM ranked WHERE r = 1)
SELECT l.row_id, l.zone_id, l.district, u.usual_district,
       zd.n / u.total AS district_share, u.usual_n / u.total AS usual_share
FROM located l JOIN zd USING (zone_id, district) JOIN usual u USING (zone_id)
WHERE l.district <> u.usual_district
"""
