"""Written map and report outputs read back as what was computed."""

from __future__ import annotations

import json
import os

from helpers import duckdb_rows
from quartier import jobs
from quartier.operators import zones
from quartier.session import output_dir


def test_geojson_features(spark, small_dir):
    heat = duckdb_rows(zones.ZONE_HEATMAP_SQL, small_dir)
    labels = {(r.lang, r.key): r.label for r in
              spark.read.parquet(f"{small_dir}/display_labels.parquet").collect()
              if r.kind == "category"}
    langs = {lang for lang, _ in labels}
    counts = {}
    for (zone_id, _, category, n), _ in heat.items():
        counts.setdefault(zone_id, {})[category] = n
    rows = jobs.zone_geojson_export(spark, small_dir).collect()
    n_zones = spark.read.parquet(f"{small_dir}/hex_zones.parquet").count()
    assert len(rows) == n_zones * len(langs)
    for r in rows:
        feature = json.loads(r.feature)
        assert feature["type"] == "Feature" and feature["id"] == str(r.zone_id)
        assert feature["geometry"]["type"] == "Polygon"
        want = {labels.get((r.lang, c), c): n for c, n in counts.get(r.zone_id, {}).items()}
        assert feature["properties"] == want
    out = output_dir(spark, "zone_geojson_export", small_dir)
    folders = sorted(d for d in os.listdir(out) if d.startswith("lang="))
    assert folders == sorted(f"lang={lang}" for lang in langs)
    text = "".join(open(os.path.join(out, "lang=fr", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(out, "lang=fr")) if f.startswith("part-"))
    assert len(text.strip().splitlines()) == n_zones


def test_bilingual_report_products(spark, small_dir):
    rows = jobs.bilingual_report(spark, small_dir).collect()
    n_zones = spark.read.parquet(f"{small_dir}/hex_zones.parquet").count()
    by_product = {}
    for r in rows:
        by_product.setdefault((r.lang, r.product), []).append(r)
    for lang in ("fr", "en"):
        assert len(by_product[(lang, "map")]) == n_zones
        for product in ("line_chart", "pie_chart", "summary"):
            (only,) = by_product[(lang, product)]
            assert only.zone_id is None
            json.loads(only.payload)
    fr = json.loads(by_product[("fr", "summary")][0].payload)
    en = json.loads(by_product[("en", "summary")][0].payload)
    assert (fr["max"], fr["min"]) == (en["max"], en["min"])
    assert sorted(fr["mean_per_hex"].values()) == sorted(en["mean_per_hex"].values())
    # A rerun overwrites the outputs with the same content.
    again = jobs.bilingual_report(spark, small_dir).collect()

    def parsed(rs):
        return sorted((r.lang, r.product, r.zone_id, json.dumps(json.loads(r.payload),
                                                                sort_keys=True)) for r in rs)

    assert parsed(again) == parsed(rows)


def test_change_features(spark, medium_dir):
    changes_rows = jobs.yoy_change_map(spark, medium_dir).collect()
    labels = {(r.lang, r.key): r.label for r in
              spark.read.parquet(f"{medium_dir}/display_labels.parquet").collect()
              if r.kind == "category"}
    langs = {lang for lang, _ in labels}
    want = {}
    for r in changes_rows:
        for lang in langs:
            want.setdefault((lang, r.zone_id), {})[labels.get((lang, r.category), r.category)] = \
                round(r.pct_change, 9)
    got = {}
    for r in jobs.zone_change_features(spark, medium_dir).collect():
        feature = json.loads(r.feature)
        assert feature["id"] == str(r.zone_id) and feature["geometry"]["type"] == "Polygon"
        got[(r.lang, r.zone_id)] = {k: round(v, 9) for k, v in feature["properties"].items()}
    assert got == want and got
