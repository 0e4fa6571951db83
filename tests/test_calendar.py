"""Calendar, rounding, label and slug expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quartier.functions.dates import (localized_date, month_cutoff, months_spanned, prior_end,
                                      prior_start, recent_start, week_end, weeks_spanned)
from quartier.functions.numbers import percent, percent_change, round_half_even
from quartier.functions.text import slug

D = dt.date


@pytest.mark.parametrize("latest, cutoff, sunday, start, lo, hi", [
    (D(2018, 4, 1), D(2018, 3, 31), D(2018, 4, 1), D(2018, 1, 1), D(2017, 1, 1), D(2017, 4, 1)),
    (D(2018, 4, 15), D(2018, 3, 31), D(2018, 4, 15), D(2018, 2, 1), D(2017, 2, 1), D(2017, 5, 1)),
    (D(2018, 3, 31), D(2018, 3, 31), D(2018, 4, 1), D(2018, 1, 1), D(2017, 1, 1), D(2017, 4, 1)),
    (D(2016, 2, 29), D(2016, 2, 29), D(2016, 3, 6), D(2015, 12, 1), D(2014, 12, 1), D(2015, 3, 1)),
])
def test_calendar_bounds(spark, latest, cutoff, sunday, start, lo, hi):
    df = spark.createDataFrame([(latest,)], "d date")
    s = recent_start(F.col("d"), 3)
    row = df.select(month_cutoff("d"), week_end("d"), s, prior_start(s),
                    prior_end(prior_start(s), 3)).first()
    assert tuple(row) == (cutoff, sunday, start, lo, hi)


def test_spans(spark):
    df = spark.createDataFrame([(D(2015, 1, 1), D(2018, 4, 1))], "a date, b date")
    assert tuple(df.select(months_spanned("a", "b"), weeks_spanned("a", "b")).first()) == (40, 170)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.45,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 1)).collect()] == [0.2, 0.4, 0.4]


def test_percent_ties_round_to_even(spark):
    df = spark.createDataFrame([(3335, 10000), (1, 16), (3, 4), (1, 3)], "n long, t long")
    assert [r[0] for r in df.select(percent("n", "t")).collect()] == [33.4, 6.2, 75.0, 33.3]


def test_percent_change_exact_threshold(spark):
    df = spark.createDataFrame([(12, 10), (8, 10), (3, 0)], "v long, b long")
    assert [r[0] for r in df.select(percent_change("v", "b")).collect()] == [
        pytest.approx(20.0), pytest.approx(-20.0), None]


def test_localized_dates(spark):
    df = spark.createDataFrame([(D(2018, 4, 1),), (D(2024, 8, 9),)], "d date")
    fr = [r[0] for r in df.select(localized_date("d", F.lit("fr"))).collect()]
    en = [r[0] for r in df.select(localized_date("d", F.lit("en"))).collect()]
    assert fr == ["01 avril 2018", "09 août 2024"]
    assert en == ["April 01, 2018", "August 09, 2024"]


def test_slugs(spark):
    df = spark.createDataFrame([("Vol dans / sur véhicule à moteur",), ("Méfait ",),
                                ("Vols qualifiés",), ("Infractions  entrainant",),
                                ("Crime grave è",)], "t string")
    assert [r[0] for r in df.select(slug("t")).collect()] == [
        "vol_dans_sur_vehicule_a_moteur", "mefait_", "vols_qualifies", "infractions_entrainant",
        "crime_grave_è"]
