"""Input tables read with declared schemas.

A folder of tables holds one Parquet dataset per table:
``crime_reports``, ``hex_zones``, ``display_labels`` and ``feed_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Incident rows: ``row_id, category, event_date, shift, district, lon, lat``."""
    return spark.read.schema(schema.INCIDENTS).parquet(path)


def with_unique_keys(zones: DataFrame, keys: list[str]) -> DataFrame:
    """``zones``, failing when computed if a ``zone_id`` is null or ``keys`` repeat."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (zones
            .withColumn("_copies", copies)
            # A filter, unlike a column, cannot be pruned away.
            .filter(F.when(F.col("zone_id").isNull(),
                           F.raise_error(F.lit("zone table: null zone_id")).cast("boolean"))
                    .when(F.col("_copies") > 1, F.raise_error(F.concat(
                        F.lit("zone table: zone_id repeated: "),
                        F.col("zone_id").cast("string"))).cast("boolean"))
                    .otherwise(F.lit(True)))
            .drop("_copies"))


def read_zones(spark: SparkSession, path: str, check_keys: bool = False) -> DataFrame:
    """Zone polygons: ``zone_id, rings, pop``.

    With ``check_keys`` the result fails when computed if a ``zone_id`` is
    null or repeated; the check is part of the plan, not a separate pass.
    """
    zones = spark.read.schema(schema.ZONES).parquet(path)
    return with_unique_keys(zones, ["zone_id"]) if check_keys else zones


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Display labels: ``lang, kind, key, label, position``, one row per lang, kind and key."""
    return (spark.read.schema(schema.LABELS).parquet(path)
            .dropDuplicates(["lang", "kind", "key"]))


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed CSV lines: ``line_id, file_name, line_no, landed_at, raw``."""
    return spark.read.schema(schema.FEED_LINES).parquet(path)


class Tables:
    """The input tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def incidents(self) -> DataFrame:
        return read_incidents(self.spark, self.path("crime_reports"))

    def zones(self, check_keys: bool = False) -> DataFrame:
        return read_zones(self.spark, self.path("hex_zones"), check_keys)

    def labels(self) -> DataFrame:
        return read_labels(self.spark, self.path("display_labels"))

    def feed_lines(self) -> DataFrame:
        return read_feed_lines(self.spark, self.path("feed_lines"))
