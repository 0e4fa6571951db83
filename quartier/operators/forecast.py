"""Expected monthly incidents per category, with the range of ordinary months.

The model is a level times a season. The level is the monthly mean of the last
twelve months, moved on by half of its change since the year before where that
change is clearer than chance. A calendar month's season is its share of the
yearly means over all years, drawn towards 1 for rare categories. Applying the
same model to the past years of the training data shows how far single months
stray from it, which gives the range.

All of it runs on the table of monthly counts, a few hundred rows per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.dates import month_cutoff, period_steps
from quartier.operators.sizing import broadcast_if_small
from quartier.session import materialize

YEAR = 12
# Incidents of an even season that every calendar month starts from.
EVEN = 10
# Standard deviations on each side of the range that hold four of five values.
FOUR_IN_FIVE = 1.2816
# A change of the level counts as clear beyond so many standard deviations.
CLEAR = 2


def monthly_forecast(daily: DataFrame, categories: DataFrame) -> DataFrame:
    """Expected counts for the last twelve complete months and the twelve after them.

    ``daily`` is the reduction of ``counts.daily_counts``; ``categories`` has the
    listed ``category`` keys. Past months are judged by what was known before
    the first of them, future months by everything up to the last complete
    month. Returns ``category, month_end, incidents`` (null in the future),
    ``expected, low, high``. A category without earlier incidents is expected
    to have none.
    """
    dated = daily.filter(F.col("event_date").isNotNull())
    span = materialize(dated.agg(F.min("event_date").alias("first"), month_cutoff(F.max("event_date")).alias("last"))
                       .filter("last IS NOT NULL"))
    keys = broadcast_if_small(categories.select("category").distinct())
    counts = (dated.join(keys, "category").groupBy("category", F.trunc("event_date", "month").alias("month"))
              .agg(F.sum("incidents").alias("n")))
    # Every category gets every month from the first in the table, and a year at least.
    months = (span.select("last", F.explode(period_steps(F.least("first", F.add_months("last", 1 - YEAR)), "last", "month")).alias("month"))
              .select("month", F.months_between(F.trunc("last", "month"), "month").cast("int").alias("back")))
    series = materialize(keys.crossJoin(F.broadcast(months)).join(counts, ["category", "month"], "left")
                         .selectExpr("category", "month", "back", "CAST(coalesce(n, 0) AS BIGINT) AS n"))

    # Training data of the past (without the last year) and of the future; ages count back from its end.
    rows = (series.select("*", F.explode(F.array(F.lit(YEAR), F.lit(0))).alias("known")).filter("back >= known")
            .selectExpr("known", "category", "month(month) AS season_of", "n", "back - known AS age")
            .withColumn("year", F.expr(f"age div {YEAR}")))
    same = Window.partitionBy("known", "category")
    rows = rows.withColumn("level", F.avg("n").over(Window.partitionBy("known", "category", "year")))
    season = Window.partitionBy("known", "category", "season_of")
    rows = (rows.withColumn("season", (F.sum("n").over(season) + EVEN) / (F.sum("level").over(season) + EVEN))
            .withColumn("model", F.lead("level", YEAR).over(same.orderBy("age")) * F.col("season")))
    fitted = rows.groupBy("known", "category").agg(
        F.max(F.when(F.col("year") == 0, F.col("level"))).alias("level"),
        F.max(F.when(F.col("year") == 1, F.col("level"))).alias("older"),
        F.expr("greatest(1D, coalesce(try_divide(sum(pow(n - model, 2)), sum(model)), 1D))").alias("scatter"))
    change, noise = F.col("level") - F.col("older"), F.sqrt((F.col("level") + F.col("older")) * F.col("scatter") / YEAR)
    fitted = fitted.withColumn("level", F.when(F.abs(change) > CLEAR * noise, F.greatest(F.col("level") + change / 2, F.lit(0.0)))
                               .otherwise(F.col("level")))
    seasons = rows.groupBy("known", "category", "season_of").agg(F.first("season").alias("season"))

    past = series.filter(F.col("back") < YEAR).selectExpr(f"{YEAR} AS known", "category", "month", "n AS incidents")
    future = series.filter(F.col("back") < YEAR).selectExpr("0 AS known", "category", f"add_months(month, {YEAR}) AS month",
                                                            "CAST(NULL AS BIGINT) AS incidents")
    expected = F.coalesce(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    reach = FOUR_IN_FIVE * F.sqrt(F.col("expected") * F.coalesce("scatter", F.lit(1.0)))
    return (past.unionByName(future).withColumn("season_of", F.month("month"))
            .join(fitted, ["known", "category"], "left").join(seasons, ["known", "category", "season_of"], "left")
            .withColumn("expected", expected)
            .select("category", F.last_day("month").alias("month_end"), "incidents", "expected",
                    F.greatest(F.col("expected") - reach, F.lit(0.0)).alias("low"), (F.col("expected") + reach).alias("high")))
