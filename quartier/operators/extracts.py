"""What one full extract of the incidents changed against another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.geometry import usable_point


def extract_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``month_end, kept, amended, withdrawn, added`` per month of either extract.

    Extracts have no key: rows are the same if all columns but ``row_id``
    are, nulls and NaN alike. Of a row that stands several times in both, the
    smaller number is kept. What is left is paired by day and usable point:
    an old and a new row there are one amended incident. Other old rows were
    withdrawn, other new ones added. Rows without a date share a null month.

    Both extracts are reduced to counts before anything is compared, so
    exact repeats and busy points cost no more than other rows.
    """
    columns = [c for c in old.columns if c != "row_id"]
    sides = (old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
             .unionByName(new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    rows = sides.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    same = F.least("_old", "_new")
    point = usable_point() & F.col("event_date").isNotNull()
    places = rows.groupBy("event_date", *[F.when(point, F.col(c)).alias(c) for c in ("lon", "lat")]).agg(
        F.sum(same).alias("kept"), F.sum(F.col("_old") - same).alias("_old"), F.sum(F.col("_new") - same).alias("_new"))
    amended = F.when(F.col("lon").isNotNull(), F.least("_old", "_new")).otherwise(0)
    return places.groupBy(F.last_day("event_date").alias("month_end")).agg(
        F.sum("kept").alias("kept"), F.sum(amended).alias("amended"),
        F.sum(F.col("_old") - amended).alias("withdrawn"), F.sum(F.col("_new") - amended).alias("added"))
