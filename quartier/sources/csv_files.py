"""Reading incident CSV files as delivered.

The files are comma-separated with a header, in ISO-8859-1, and may order
their columns differently, so fields are taken by header name. Spark's CSV
reader applies one header to all the files it reads, so the files are first
grouped by their header line (found in one distributed pass over the first
split of each file) and each group is read with its own header. Every field
is read as text (no schema inference) and typed with the same rules as the
landed-line parser; ``strict`` fails the read on a malformed date, naming
the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.dates import parse_date
from quartier.sources.feed import FIELDS

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _files_by_header(spark: SparkSession, path: str, encoding: str) -> dict[str, list[str]]:
    """File paths under ``path`` grouped by their first line.

    Only the splits that start a file are kept, and within a split rows keep
    file order, so the first row of each is the file's header. The result
    has one entry per file, like the file listing the reader already holds.
    """
    lines = (spark.read.option("encoding", encoding).text(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"), "value",
                     F.monotonically_increasing_id().alias("order")))
    heads = (lines.filter(F.col("start") == 0).groupBy("file")
             .agg(F.min_by("value", "order").alias("header")))
    groups: dict[str, list[str]] = {}
    for row in heads.collect():
        groups.setdefault(row["header"].rstrip("\r"), []).append(row["file"])
    return groups


def read_incident_csv(spark: SparkSession, path: str, strict: bool = True,
                      encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed incident rows from CSV files under ``path``.

    Returns ``file_name, category, event_date, shift, district, lon, lat``;
    empty fields are nulls. With ``strict`` a non-empty date that is not a
    real ``yyyy-MM-dd`` date fails the job; otherwise it becomes null.
    """
    groups = _files_by_header(spark, path, encoding)
    parts = []
    for files in groups.values():
        part = (spark.read.option("header", True).option("encoding", encoding)
                .option("mode", "FAILFAST").option("inferSchema", False).csv(files))
        missing = [name for name in FIELDS.values() if name not in part.columns]
        if missing:
            raise ValueError(f"CSV header of {files[0]} lacks {missing}")
        parts.append(part.select(F.col("_metadata.file_path").alias("_file"),
                                 *[F.col(f"`{n}`") for n in FIELDS.values()]))
    if not parts:
        raise ValueError(f"no CSV files under {path}")
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.unionByName(part)

    def text(name):
        c = F.col(f"`{name}`")
        return F.when(c != "", c)

    date_text = text(FIELDS["event_date"])
    date = parse_date(date_text)
    if strict:
        # A filter, unlike a column, cannot be pruned away, so counting the rows checks them too.
        raw = raw.filter(F.when(date_text.isNotNull() & date.isNull(), F.raise_error(F.concat(
            F.lit("malformed date in "), F.col("_file"), F.lit(": "), date_text)).cast("boolean")).otherwise(F.lit(True)))
    district, lon, lat = text(FIELDS["district"]), text(FIELDS["lon"]), text(FIELDS["lat"])
    return raw.select(
        F.col("_file").alias("file_name"),
        text(FIELDS["category"]).alias("category"),
        date.alias("event_date"),
        text(FIELDS["shift"]).alias("shift"),
        F.when(district.rlike(_INTEGER), district.try_cast("int")).alias("district"),
        F.when(lon.rlike(_DECIMAL), lon.try_cast("double")).alias("lon"),
        F.when(lat.rlike(_DECIMAL), lat.try_cast("double")).alias("lat"))
