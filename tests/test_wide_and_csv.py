"""CSV files as delivered, and the wide table forms."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quartier import jobs
from quartier.operators import changes, labels as lbl, zones
from quartier.schema import LABELS
from quartier.sources.csv_files import read_incident_csv
from quartier.sources.tables import Tables


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as f:
        f.write("\n".join(lines).encode("latin-1") + b"\n")


def test_csv_files_by_header_name(spark, scratch):
    # Made-up extracts: two column orders, a quoted district with commas.
    _write(scratch, "a.csv", ["CATEGORIE,DATE,QUART,PDQ,X,Y,LONG,LAT",
                              "Méfait,2019-05-03,soir,29,1.0,2.0,-73.5,45.5",
                              'Introduction,2015-01-22,nuit,"PDQ temporaire, temporaire",1,2,-73.1,45.2'])
    _write(scratch, "b.csv", ["DATE,CATEGORIE,QUART,PDQ,LAT,LONG,X,Y",
                              "2020-09-02,Vols qualifiés,jour,,45.25,-73.75,1,2"])
    rows = sorted(tuple(r)[1:] for r in read_incident_csv(spark, scratch).collect())
    assert rows == [
        ("Introduction", dt.date(2015, 1, 22), "nuit", None, -73.1, 45.2),
        ("Méfait", dt.date(2019, 5, 3), "soir", 29, -73.5, 45.5),
        ("Vols qualifiés", dt.date(2020, 9, 2), "jour", None, -73.75, 45.25),
    ]


def test_csv_malformed_date(spark, scratch):
    _write(scratch, "c.csv", ["CATEGORIE,DATE,QUART,PDQ,X,Y,LONG,LAT",
                              "Méfait,2019/05/03,soir,29,1.0,2.0,-73.5,45.5"])
    with pytest.raises(Exception, match="malformed date in .*c.csv"):
        read_incident_csv(spark, scratch).collect()
    for rows in (read_incident_csv(spark, scratch), read_incident_csv(spark, scratch).select("category")):
        with pytest.raises(Exception, match="malformed date"):
            rows.count()
    assert read_incident_csv(spark, scratch, strict=False).first().event_date is None


def test_dense_zone_matrix_matches_long_heatmap(spark, small_dir):
    t = Tables(spark, small_dir)
    counts = zones.zone_category_counts(zones.matched_rows(t.incidents(), t.zones()))
    cats = sorted(r.key for r in t.labels().filter("kind = 'category'").select("key").distinct().collect())
    wide = zones.dense_zone_matrix(t.zones(), counts, cats)
    assert wide.count() == t.zones().count()
    long = {(r.zone_id, r.category): r.incidents for r in jobs.zone_heatmap(spark, small_dir).collect()}
    for r in wide.collect():
        for c in cats:
            assert r[c] == long[(r.zone_id, c)]


def test_change_pivot(spark):
    df = spark.createDataFrame([(1, "A", 25.0), (1, "B", -30.0), (2, "A", 50.0)],
                               "zone_id long, category string, pct_change double")
    got = {r.zone_id: (r.A, r.B) for r in changes.change_pivot(df, ["A", "B"]).collect()}
    assert got == {1: (25.0, -30.0), 2: (50.0, None)}


def test_slug_and_translated_columns(spark, small_dir):
    labels = Tables(spark, small_dir).labels()
    df = spark.createDataFrame([(1, 2, 3)], "zone_id long, `Méfait` long, `Vol dans / sur véhicule à moteur` long")
    assert lbl.slug_columns(df).columns == ["zone_id", "mefait", "vol_dans_sur_vehicule_a_moteur"]
    assert lbl.translate_columns(df, labels, "en").columns == ["zone_id", "Mischief",
                                                              "Theft from a vehicle"]


def test_categories_with_one_label_share_a_column(spark, scratch):
    labels = spark.createDataFrame([("en", "category", k, v, i) for i, (k, v) in enumerate(
        [("a", "Theft"), ("b", "Mischief"), ("c", "theft")])], LABELS)
    wide = spark.createDataFrame([(1, 2, 3, 4), (2, None, 5, 6)], "zone_id long, a long, b long, c long")
    found = lbl.translate_columns(wide, labels, "en")
    found.write.parquet(f"{scratch}/wide")
    assert found.columns == ["zone_id", "Theft", "Mischief"] and {tuple(r) for r in found.collect()} == {(1, 4, 3), (2, 6, 5)}
    assert lbl.translate_columns(wide, labels, "en", lambda x, y: x + y).first().Theft == 6
    drops = spark.createDataFrame([(-30.0, None, 20.0), (None, 5.0, 25.0)], "a double, b double, c double")
    assert [r.Theft for r in lbl.translate_columns(drops, labels, "en", changes.largest_change).collect()] == [-30, 25]


def test_wide_tables_are_labelled_and_agree_with_the_long_ones(spark, small_dir):
    labels = {(r.lang, r.key): r.label for r in Tables(spark, small_dir).labels().filter("kind = 'category'").collect()}
    cells = {(r.zone_id, r.category): r.incidents for r in jobs.zone_heatmap(spark, small_dir).collect()}
    flagged = {(r.zone_id, r.category): r.pct_change for r in jobs.yoy_changes(spark, small_dir).collect()}
    keys = [k for lang, k in labels if lang == "fr"]
    for r in jobs.wide_zone_map(spark, small_dir, "fr").collect():
        assert all(r[labels["fr", k]] == cells.get((r.zone_id, k), 0) for k in keys)
    changed = jobs.wide_change_map(spark, small_dir).collect()
    assert {r.zone_id for r in changed} == {z for z, k in flagged if k in keys}
    for r in changed:
        assert all(r[labels["en", k]] == flagged.get((r.zone_id, k)) for k in keys)


def test_legend_quantiles_have_the_right_rank(spark, small_dir):
    t = Tables(spark, small_dir)
    listed = {r.key for r in t.labels().filter("kind = 'category'").collect()}
    cells = sorted(r.incidents for r in jobs.zone_category_counts(spark, small_dir).collect() if r.category in listed)
    got = {r.quantile: r.value for r in jobs.approx_legend_quantiles(spark, small_dir).collect()}
    assert sorted(got) == [0.2, 0.4, 0.6, 0.8]
    for q, value in got.items():
        below, up_to = sum(c < value for c in cells), sum(c <= value for c in cells)
        assert below - 1 <= q * len(cells) <= up_to + 1
