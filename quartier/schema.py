"""Declared schemas of the input tables.

Reading with a declared schema fixes column types instead of inferring
them, and fails early when a table does not have the expected shape.
"""

from pyspark.sql import types as T

INCIDENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("shift", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("rings", RINGS),
    T.StructField("pop", T.DoubleType()),
])

LABELS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("raw", T.BinaryType()),
])

# Typed incident rows parsed from landed CSV extracts.
PARSED_INCIDENTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("shift", T.StringType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

INCIDENT_COLUMNS = [f.name for f in INCIDENTS.fields]
