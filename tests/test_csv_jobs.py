"""CSV jobs against a plain-Python reading of the same files (brute force, line by line)."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from bondlake.plans import csv_jobs
from bondlake.schemas import CSV_HEADER_LINE
from helpers import normalise

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DMY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def decode(raw: bytes, declared):
    if declared is None:
        try:
            t = raw.decode("utf-8")
            t = t[1:] if t.startswith("\ufeff") else t
        except UnicodeDecodeError:
            t = raw.decode("latin-1")
    elif declared.upper() in ("UTF-8", "UTF8"):
        t = raw.decode("utf-8", errors="replace")
        t = t[1:] if t.startswith("\ufeff") else t
    else:
        t = raw.decode("latin-1")
    return t[:-1] if t.endswith("\r") else t


def num(s):
    if s is None:
        return None, False
    t = s.strip()
    if t == "" or t.lower() == "nan":
        return None, False
    t = t.replace(",", ".")
    if NUMBER.fullmatch(t):
        return float(t), False
    return None, True


def day(s):
    if s is None:
        return None
    m = DMY.fullmatch(s.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def python_reading(root):
    files = pq.read_table(os.path.join(root, "csv_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(root, "csv_lines.parquet")).to_pylist()
    declared = {f["file_name"]: f["declared_encoding"] for f in files}
    texts = {}
    for ln in lines:
        texts[(ln["file_name"], ln["line_no"])] = decode(bytes(ln["line"]), declared.get(ln["file_name"]))
    header_ok = {fn: texts.get((fn, 1)) == CSV_HEADER_LINE for fn in {k[0] for k in texts}}
    quarantine, loaded = [], []
    for (fn, no), t in texts.items():
        if no <= 1:
            continue
        fields = t.split(";")
        if not header_ok[fn]:
            reason = "bad_header"
        elif t == "":
            reason = "blank"
        elif len(fields) != 8:
            reason = "field_count"
        elif day(fields[1]) is None or day(fields[2]) is None:
            reason = "bad_date"
        elif any(num(f)[1] for f in fields[3:]):
            reason = "bad_number"
        else:
            reason = None
        if reason:
            quarantine.append((fn, no, reason, t))
        else:
            loaded.append((fn, no, fields))
    return files, texts, header_ok, quarantine, loaded


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, python_reading(root)


def test_quarantine(spark, case):
    root, (_, _, _, quarantine, _) = case
    got = [tuple(r) for r in csv_jobs.csv_line_quarantine_job(spark, root).collect()]
    assert normalise(got) == normalise(quarantine)


def test_conform_schema(spark, case):
    root, (files, _, _, _, loaded) = case
    received = {f["file_name"]: f["received_at"] for f in files}
    expected = []
    for fn, no, f in loaded:
        ts = received.get(fn)
        stamp = None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        dates = [dt.datetime.combine(day(x), dt.time()) for x in (f[1], f[2])]
        expected.append((fn, no, *[num(x)[0] for x in f[3:]], *dates, f[0] or None, stamp))
    got = [tuple(r) for r in csv_jobs.conform_schema_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_scan(spark, case):
    root, (_, texts, header_ok, _, _) = case
    expected = []
    for (fn, no), t in texts.items():
        if no > 1 and header_ok[fn] and t != "":
            f = (t.split(";") + [None] * 8)[:8]
            expected.append((fn, no, *[x if x else None for x in f]))
    got = [tuple(r) for r in csv_jobs.csv_scan_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def detect(raws):
    if all(b < 128 for raw in raws for b in raw):
        return "ASCII"
    try:
        for raw in raws:
            raw.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "ISO-8859-1"


def test_file_validation_adds_up(spark, case, data_dir):
    root, (files, _, header_ok, quarantine, loaded) = case
    raws = {}
    for ln in pq.read_table(os.path.join(root, "csv_lines.parquet")).to_pylist():
        raws.setdefault(ln["file_name"], []).append(bytes(ln["line"]))
    rows = {r["file_name"]: r for r in csv_jobs.csv_file_validation_job(spark, root).collect()}
    assert set(rows) == {f["file_name"] for f in files}
    for f in files:
        r = rows[f["file_name"]]
        found = detect(raws.get(f["file_name"], []))
        assert r["detected_encoding"] == found
        assert r["header_ok"] == header_ok.get(f["file_name"], False)
        declared = f["declared_encoding"]
        assert r["encoding_mismatch"] == (declared is not None and found != "ASCII" and declared.upper() != found)
    for name, r in rows.items():
        assert r["data_lines"] == r["blank_lines"] + r["loadable_lines"] + r["bad_lines"]
        assert r["loadable_lines"] == sum(1 for fn, _, _ in loaded if fn == name)
        assert r["blank_lines"] == sum(1 for fn, _, reason, _ in quarantine if fn == name and reason == "blank")


def test_ingest_applies_replace_loads(spark, case):
    root, (files, _, _, _, loaded) = case
    order = sorted(files, key=lambda f: (f["received_at"], f["file_name"]))
    start = max((i for i, f in enumerate(order) if f["load_mode"].lower() == "replace"), default=0)
    kept_files = {f["file_name"] for f in order[start:]}
    expected = 0
    for fn, _, f in loaded:
        if fn in kept_files and f[0]:
            low = f[0].lower()
            expected += ("ipca" in low) + ("prefixado" in low)
    got = csv_jobs.csv_ingest_to_source_job(spark, root)
    assert got.count() == expected
