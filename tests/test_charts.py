"""Chart and summary payloads against pandas computations on the same tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from conftest import table_dirs
from helpers import duckdb_rows
from quartier import jobs
from quartier.operators import zones


def tenths(num: int, den: int):
    if den == 0:
        return None
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))


def _tables(tables_dir):
    inc = pd.read_parquet(f"{tables_dir}/crime_reports.parquet")
    lab = pd.read_parquet(f"{tables_dir}/display_labels.parquet").drop_duplicates(
        ["lang", "kind", "key"])
    return inc, lab


def _month_end(d):
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _week_end(d):
    return d + dt.timedelta(days=(6 - d.weekday()))


def _months(first, last):
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(_month_end(dt.date(y, m, 1)))
        y, m = y + (m == 12), m % 12 + 1
    return out


def _expected_line_chart(inc, lab, period):
    dates = inc.event_date.dropna()
    first, last = min(dates), max(dates)
    cutoff = last if _month_end(last) == last else dt.date(last.year, last.month, 1) - dt.timedelta(days=1)
    n_months = len(_months(first, last))
    n_weeks = (_week_end(last) - _week_end(first)).days // 7 + 1
    if period == "month":
        spine = _months(first, cutoff)
    else:
        spine = [_week_end(first) + dt.timedelta(days=7 * i) for i in range(n_weeks)]
    cats = lab[lab.kind == "category"]
    out = {}
    for r in cats.itertuples():
        rows = inc[inc.category == r.key]
        total = len(rows)
        dated = rows[rows.event_date.notna()]
        if period == "month":
            dated = dated[dated.event_date <= cutoff]
            keys = [_month_end(d) for d in dated.event_date]
        else:
            dated = dated[dated["shift"].notna()]
            keys = [_week_end(d) for d in dated.event_date]
        counts = pd.Series(keys, dtype=object).value_counts().to_dict()
        out[(r.lang, int(r.position))] = (
            r.label, [d.isoformat() for d in spine], [int(counts.get(d, 0)) for d in spine],
            tenths(total, n_weeks), tenths(total, n_months))
    return out


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("period", ["month", "week"])
def test_line_chart(spark, tables_dir, period):
    inc, lab = _tables(tables_dir)
    job = jobs.line_chart_payload if period == "month" else jobs.weekly_line_chart_payload
    got = {(r.lang, r.position): (r.title, r.labels, r.data, r.average_week, r.average_month)
           for r in job(spark, tables_dir).collect()}
    assert got == _expected_line_chart(inc, lab, period)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_pie_chart(spark, tables_dir):
    inc, lab = _tables(tables_dir)
    shifts = lab[lab.kind == "shift"]
    counted = inc[inc.category.isin(lab[lab.kind == "category"].key)
                  & inc["shift"].isin(shifts.key)]
    expected = {}
    for r in lab[lab.kind == "category"].itertuples():
        order = shifts[shifts.lang == r.lang].sort_values("position")
        rows = counted[counted.category == r.key]
        n = rows["shift"].value_counts().to_dict()
        data = [tenths(100 * int(n.get(k, 0)), len(rows)) for k in order.key] if len(rows) else None
        expected[(r.lang, int(r.position))] = (r.label, list(order.label), data)
    got = {(r.lang, r.position): (r.title, r.labels, r.data)
           for r in jobs.pie_chart_payload(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_summary(spark, tables_dir):
    inc, lab = _tables(tables_dir)
    cats = lab[lab.kind == "category"]
    firsts = inc[inc.category.notna()].groupby("category").row_id.min().sort_values()
    cells = duckdb_rows(zones.ZONE_CATEGORY_COUNTS_SQL, tables_dir)
    totals = {}
    for (zone, cat, n), k in cells.items():
        totals[cat] = totals.get(cat, 0) + n * k
    n_zones = len(pd.read_parquet(f"{tables_dir}/hex_zones.parquet"))
    values = [n for (_, _, n) in cells]
    last = max(inc.event_date.dropna())
    french = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
              "septembre", "octobre", "novembre", "décembre"]
    got = {r.lang: r for r in jobs.summary_payload(spark, tables_dir).collect()}
    assert set(got) == set(lab.lang)
    for lang, row in got.items():
        names = dict(zip(cats[cats.lang == lang].key, cats[cats.lang == lang].label))
        assert row.crime_categories == [names.get(c, c) for c in firsts.index]
        assert row.mean_per_hex == {names.get(c, c): tenths(t, n_zones) for c, t in totals.items()}
        assert (row.max, row.min) == (max(values), min(v for v in values if v >= 1))
        if lang == "fr":
            assert row.latest_date == f"{last.day:02d} {french[last.month - 1]} {last.year}"
        else:
            assert row.latest_date == last.strftime("%B %d, %Y")


def test_report_payloads_parse_back(spark, small_dir):
    line = {(r.lang, r.position): r for r in jobs.line_chart_payload(spark, small_dir).collect()}
    pie = {(r.lang, r.position): r for r in jobs.pie_chart_payload(spark, small_dir).collect()}
    summary = {r.lang: r for r in jobs.summary_payload(spark, small_dir).collect()}
    payloads = {(r.lang, r.product): r.payload
                for r in jobs.report_json_export(spark, small_dir).collect()}
    assert set(payloads) == {(lang, p) for lang in summary
                             for p in ("line_chart", "pie_chart", "summary")}
    for lang in summary:
        doc = json.loads(payloads[(lang, "line_chart")])
        rows = [line[k] for k in sorted(k for k in line if k[0] == lang)]
        assert doc["labels"] == rows[0].labels
        assert [g["title"] for g in doc["graphs"]] == [r.title for r in rows]
        assert [g["data"] for g in doc["graphs"]] == [r.data for r in rows]
        assert [g["averageMonth"] for g in doc["graphs"]] == [r.average_month for r in rows]
        pie_doc = json.loads(payloads[(lang, "pie_chart")])
        pies = [pie[k] for k in sorted(k for k in pie if k[0] == lang)]
        assert pie_doc["labels"] == pies[0].labels
        assert [g["data"] for g in pie_doc["graphs"]] == [r.data for r in pies]
        s = json.loads(payloads[(lang, "summary")])
        assert s["crime_categories"] == summary[lang].crime_categories
        assert s["mean_per_hex"] == summary[lang].mean_per_hex
        assert (s["max"], s["min"], s["latest_date"]) == (
            summary[lang].max, summary[lang].min, summary[lang].latest_date)
    assert "é" in payloads[("fr", "line_chart")]
