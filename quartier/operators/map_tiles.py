"""Incident counts on web-map tiles, from the whole city down to a street corner."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.geometry import usable_point
from quartier.session import materialize
from quartier.sqlref import USABLE_POINT

# The northern edge of a square web map, in degrees.
MAX_LATITUDE = 85.0511


def tile_counts(incidents: DataFrame, min_zoom: int = 8, max_zoom: int = 18) -> DataFrame:
    """``zoom, x, y, category, incidents`` of every tile and category with incidents.

    Tiles are those of web maps (Mercator), ``x`` from the west and ``y`` from
    the north. Rows are counted once, on the smallest tiles; larger tiles add
    up those under them, so every zoom has the same total per category.
    """
    lat = F.radians("lat")
    side = float(2 ** max_zoom)
    north = (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    smallest = materialize(
        incidents.filter(usable_point() & F.col("category").isNotNull()
                         & (F.col("lon") >= -180) & (F.col("lat") <= MAX_LATITUDE))
        .groupBy(F.floor(side * (F.col("lon") + 180) / 360).alias("x"), F.floor(side * north).alias("y"), "category")
        .agg(F.count(F.lit(1)).alias("incidents")))
    return (smallest.withColumn("zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
            .groupBy("zoom", *[F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c) for c in ("x", "y")], "category")
            .agg(F.sum("incidents").alias("incidents")))


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write one folder per zoom, replacing the previous map; return what was written."""
    tiles.write.mode("overwrite").partitionBy("zoom").parquet(path)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(path).select(*tiles.columns)


# Reference SQL (DuckDB), each zoom counted from the rows.
MAP_TILES_SQL = f"""
WITH placed AS (SELECT category, lon, radians(lat) AS p FROM crime_reports
                WHERE {USABLE_POINT} AND category IS NOT NULL AND lon >= -180 AND lat <= 85.0511),
zooms AS (SELECT CAST(unnest(range(8, 19)) AS INTEGER) AS zoom)
SELECT zoom, CAST(floor(2 ** zoom * (lon + 180) / 360) AS BIGINT) AS x,
       CAST(floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS BIGINT) AS y, category, count(*) AS incidents
FROM placed CROSS JOIN zooms GROUP BY ALL
"""
