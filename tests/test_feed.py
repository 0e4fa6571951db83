"""Parsing of landed CSV lines against an independent parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

import pandas as pd
import pytest
from quartier import jobs
from quartier.schema import FEED_LINES

FIELDS = {"category": "CATEGORIE", "event_date": "DATE", "shift": "QUART",
          "district": "PDQ", "lon": "LONG", "lat": "LAT"}


def _date(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _int(v):
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 else None


def _dec(v):
    return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None


def brute_force(lines: pd.DataFrame):
    """(parsed rows, quarantined rows) computed line by line in Python."""
    parsed, quarantined = [], []
    headers = {}
    texts = {}
    for r in lines.itertuples():
        text = bytes(r.raw).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        texts[r.line_id] = text
        if r.line_no == 1:
            headers[r.file_name] = (text, next(csv.reader([text])))
    for r in lines.itertuples():
        text = texts[r.line_id]
        if r.line_no == 1 or text == "" or r.file_name not in headers:
            continue
        header_text, header = headers[r.file_name]
        fields = next(csv.reader([text]))
        reason = None
        values = dict(zip(header, fields))
        get = {k: (values.get(n) or None) for k, n in FIELDS.items()}
        if len(fields) != len(header):
            reason = "field_count"
        elif text == header_text:
            reason = "header"
        elif get["event_date"] is not None and _date(get["event_date"]) is None:
            reason = "bad_date"
        elif get["district"] is not None and _int(get["district"]) is None:
            reason = "bad_district"
        elif ((get["lon"] is not None and _dec(get["lon"]) is None)
              or (get["lat"] is not None and _dec(get["lat"]) is None)):
            reason = "bad_number"
        if reason:
            quarantined.append((r.line_id, r.file_name, r.line_no, reason))
        else:
            parsed.append((r.line_id, r.file_name, get["category"],
                           _date(get["event_date"]) if get["event_date"] else None, get["shift"],
                           _int(get["district"]) if get["district"] else None,
                           _dec(get["lon"]) if get["lon"] else None,
                           _dec(get["lat"]) if get["lat"] else None))
    return Counter(parsed), Counter(quarantined)


# Made-up extract lines covering every outcome: quoted fields with commas,
# a reordered header, carriage returns, a UTF-8 line, a repeated header,
# blank lines and each kind of malformed field.
MADE_UP = [
    ("a.csv", ["CATEGORIE,DATE,QUART,PDQ,X,Y,LONG,LAT",
               "Méfait,2019-05-03,soir,29,1.0,2.0,-73.5,45.5",
               "Méfait,2019/05/03,soir,29,1.0,2.0,-73.5,45.5",
               "Méfait,2019-02-30,soir,29,1.0,2.0,-73.5,45.5",
               "Méfait,,jour,,1.0,2.0,,",
               'Introduction,2015-01-22,nuit,"PDQ temporaire, temporaire",1,2,-73.1,45.2',
               'Vol,2015-03-08,jour,,1,2,-73.0,"45,581917"',
               "Vol,2015-03-08,jour,,1,2,-73.0",
               "Vol,2015-03-08,jour,,1,2,-73.0,45.5,0",
               "",
               "CATEGORIE,DATE,QUART,PDQ,X,Y,LONG,LAT",
               "Vols qualifiés,2016-01-01,nuit,+7,1,2,-73.25,45.75\r"]),
    ("b.csv", ['DATE,CATEGORIE,QUART,PDQ,LAT,LONG,X,Y\r',
               '2020-09-02,"Vol dans / sur véhicule à moteur","soir",21,45.506165,-73.384446,1,2\r',
               "\r"]),
]


def _made_up_lines(spark):
    rows, line_id = [], 0
    landed = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    for name, lines in MADE_UP:
        for no, text in enumerate(lines, start=1):
            raw = text.encode("utf-8" if "qualifiés" in text else "latin-1")
            rows.append((line_id, name, no, landed, bytearray(raw)))
            line_id += 1
    return spark.createDataFrame(rows, FEED_LINES)


def test_file_audit_matches_line_by_line_parsing(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet").toPandas()
    parsed, quarantined = brute_force(lines)
    want = {}
    for name, rows in lines.groupby("file_name"):
        dates = [r[3] for r in parsed if r[1] == name and r[3]]
        want[name] = (rows.landed_at.iloc[0], len(rows), sum(bytes(b) in (b"", b"\r") for b in rows.raw),
                      sum(r[1] == name for r in parsed), sum(r[1] == name for r in quarantined),
                      min(dates, default=None), max(dates, default=None))
    audit = jobs.feed_file_audit(spark, small_dir).toPandas()
    assert dict(zip(audit.file_name, audit.landed_at, strict=True)) == {k: v[0] for k, v in want.items()}
    got = {r.file_name: tuple(r)[2:] for r in jobs.feed_file_audit(spark, small_dir).collect()}
    assert got == {k: v[1:] for k, v in want.items()}


def test_strict_scan_fails_naming_the_line(spark, small_dir):
    with pytest.raises(Exception, match=r"malformed line drop/.*:[0-9]+ \(bad_date\)"):
        jobs.incident_csv_scan(spark, small_dir).collect()


def test_repeated_lines(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet").toPandas()
    lines["text"] = [bytes(b)[:-1] if bytes(b).endswith(b"\r") else bytes(b) for b in lines.raw]
    data = lines[(lines.line_no != 1) & (lines.text != b"")]
    groups = data.groupby("text").agg(first=("line_id", "min"), copies=("line_id", "size"),
                                      files=("file_name", "nunique"))
    want = Counter((int(r.first), int(r.copies), int(r.files))
                   for r in groups[groups.copies >= 2].itertuples())
    got = Counter(tuple(r) for r in jobs.feed_repeated_lines(spark, small_dir).collect())
    assert got == want


def test_late_rows(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    landed = {r.line_id: r.day for r in lines.selectExpr(
        "line_id", "CAST(date_from_unix_date(CAST(floor(unix_seconds(landed_at) / 86400) AS INT)) AS STRING) day").collect()}
    lags = {r[0]: (dt.date.fromisoformat(landed[r[0]]) - r[3]).days for r in brute_force(lines.toPandas())[0] if r[3]}
    middle = sorted(lags.values())[len(lags) // 2]
    for most in (120, middle):
        got = {r.line_id: r.lag_days for r in jobs.late_feed_rows(spark, small_dir, max_lag_days=most).collect()}
        assert got == {k: v for k, v in lags.items() if v > most}
    assert got
