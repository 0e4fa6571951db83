"""Invariants that hold whatever the data: sums, density and language independence."""

from __future__ import annotations

import json

import pytest

from conftest import table_dirs
from quartier import jobs


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_cells_sum_to_joined_pairs(spark, tables_dir):
    pairs = jobs.point_in_zone_join(spark, tables_dir).filter("category IS NOT NULL").count()
    cells = jobs.zone_category_counts(spark, tables_dir).groupBy().sum("incidents").first()[0]
    assert cells == pairs


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_heatmap_is_dense(spark, tables_dir):
    heat = jobs.zone_heatmap(spark, tables_dir)
    n_zones = spark.read.parquet(f"{tables_dir}/hex_zones.parquet").count()
    n_cats = heat.select("category").distinct().count()
    assert heat.count() == n_zones * n_cats
    assert heat.select("zone_id", "category").distinct().count() == heat.count()


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_rejects_cover_every_row(spark, tables_dir):
    total = spark.read.parquet(f"{tables_dir}/crime_reports.parquet").count()
    assert jobs.coordinate_rejects(spark, tables_dir).groupBy().sum("incidents").first()[0] == total


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_numbers_do_not_depend_on_language(spark, tables_dir):
    line = jobs.line_chart_payload(spark, tables_dir).collect()
    by_pos = {}
    for r in line:
        by_pos.setdefault(r.position, set()).add((tuple(r.labels), tuple(r.data),
                                                  r.average_week, r.average_month))
    assert all(len(v) == 1 for v in by_pos.values())
    feats = jobs.zone_geojson_export(spark, tables_dir).collect()
    per_zone = {}
    for r in feats:
        props = json.loads(r.feature)["properties"]
        per_zone.setdefault(r.zone_id, set()).add(tuple(sorted(props.values())))
    assert all(len(v) == 1 for v in per_zone.values())


def test_partial_month_split(spark, small_dir):
    # Complete months plus the rows after the cutoff are all dated rows.
    dated = spark.read.parquet(f"{small_dir}/crime_reports.parquet").filter(
        "event_date IS NOT NULL")
    cutoff = jobs.latest_date(spark, small_dir).first().month_cutoff
    kept = jobs.complete_months(spark, small_dir).count()
    assert kept + dated.filter(dated.event_date > cutoff).count() == dated.count()
