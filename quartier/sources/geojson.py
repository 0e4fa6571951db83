"""Zones from GeoJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartier.sources.tables import with_unique_keys


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def _schema(fields: str) -> T.StructType:
    return T.DataType.fromDDL(f"struct<{fields}>")


def read_geojson_zones(spark: SparkSession, path: str, one_per_line: bool = False,
                       population: str = "POP") -> DataFrame:
    """Polygons of all GeoJSON files under ``path``: ``file, zone_id, rings, pop``.

    Each file is one FeatureCollection or, with ``one_per_line``, has a
    Feature on every line, which lets Spark split large files. A feature
    keeps its own id if it has one; otherwise its position in the file,
    counted from 0, numbers it. ``population`` names the property with the
    residents. The result fails when computed if an id is repeated in a file
    or is no whole number, or if a geometry is not a polygon.
    """
    feature = (f"id: string, properties: struct<`{population}`: double>, "
               "geometry: struct<type: string, coordinates: array<array<array<double>>>>")
    if one_per_line:
        rows = (spark.read.schema(_schema(feature)).json(path, mode="FAILFAST")
                .select("*", F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_line")))
        # Lines are numbered within each block of a file; earlier blocks count before them.
        blocks = (rows.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_before", F.sum("_n").over(Window.partitionBy("file").orderBy("_block")) - F.col("_n"))
                  .drop("_n"))
        line = F.row_number().over(Window.partitionBy("file", "_block").orderBy("_line"))
        rows = rows.withColumn("_line", line - 1).join(blocks, ["file", "_block"]).withColumn(
            "_position", F.col("_before") + F.col("_line"))
    else:
        rows = (spark.read.schema(_schema(f"features: array<struct<{feature}>>"))
                .json(path, multiLine=True, mode="FAILFAST")
                .select(F.col("_metadata.file_path").alias("file"), F.posexplode("features").alias("_position", "_f"))
                .select("file", "_position", "_f.*"))
    number = F.when(F.col("id").isNull(), F.col("_position")).otherwise(F.col("id").try_cast("bigint"))
    polygon = F.col("geometry.type") == "Polygon"
    rings = F.when(polygon, F.col("geometry.coordinates")).otherwise(F.raise_error(F.concat(
        F.lit("zone file: not a polygon: "), F.coalesce("geometry.type", F.lit("no geometry")))))
    return with_unique_keys(rows.select(
        "file", number.cast("bigint").alias("zone_id"), rings.alias("rings"),
        _finite(F.col("properties")[population]).alias("pop")), ["file", "zone_id"])
