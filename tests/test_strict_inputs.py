"""Inputs that must fail loudly, and inputs that must not fail at all."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from quartier import jobs, schema
from quartier.operators import zones as zn
from quartier.sources.tables import Tables, read_zones

HEADER = "CATEGORIE,DATE,QUART,PDQ,X,Y,LONG,LAT"


def _lines(spark, *texts, first=1):
    # Lines made up for the test.
    now = dt.datetime(2020, 1, 1)
    rows = [(i, "drop/a.csv", first + i, now, bytearray(t.encode("latin-1"))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema.FEED_LINES)


def test_zone_key_check_fails_on_count(spark, tmp_path):
    ring = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    for ids, error in (((1, 1), "repeated"), ((1, None), "null zone_id")):
        path = f"{tmp_path}/{error.replace(' ', '-')}"
        spark.createDataFrame([(i, ring, 0.0) for i in ids], schema.ZONES).write.parquet(path)
        with pytest.raises(Exception, match=error):
            read_zones(spark, path, check_keys=True).count()


@pytest.mark.parametrize("tables", table_dirs())
def test_distinct_locations_are_close_to_exact(spark, tables):
    t = Tables(spark, tables)
    exact = {r.zone_id: r.n for r in zn.matched_rows(t.incidents(), t.zones()).groupBy("zone_id").agg(
        F.count_distinct("lon", "lat").alias("n")).collect()}
    got = {r.zone_id: r.locations for r in jobs.approx_distinct_locations_per_zone(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[z] - n) <= 0.05 * n for z, n in exact.items())
