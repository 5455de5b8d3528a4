"""Line-level CSV queries against the plain-Python reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from bondlake.plans import csv_jobs, refine_jobs
from helpers import normalise
from test_csv_jobs import day, decode, num, python_reading

BASE_MS = 1781136000000
ANCHOR = dt.date(2026, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    files, texts, header_ok, quarantine, loaded = python_reading(root)
    scanned = []
    for (fn, no), t in texts.items():
        if no > 1 and header_ok[fn] and t != "":
            f = (t.split(";") + [None] * 8)[:8]
            scanned.append((fn, no, [x if x else None for x in f]))
    return root, loaded, scanned


def epoch_ms(d):
    return None if d is None else (d - dt.date(1970, 1, 1)).days * 86_400_000


def test_encoding_fallback(spark, case):
    root = case[0]
    lines = pq.read_table(os.path.join(root, "csv_lines.parquet")).to_pylist()
    expected = [(ln["file_name"], ln["line_no"], decode(bytes(ln["line"]), None)) for ln in lines]
    got = [tuple(r) for r in csv_jobs.csv_encoding_fallback_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_number_and_date_parsing(spark, case):
    root, _, scanned = case
    numbers = [(fn, no, *[num(x)[0] for x in f[3:]], sum(num(x)[1] for x in f[3:])) for fn, no, f in scanned]
    got = [tuple(r) for r in csv_jobs.parse_decimal_comma_job(spark, root).collect()]
    assert normalise(got) == normalise(numbers)
    dates = [(fn, no, day(f[1]), day(f[2]), (day(f[1]) is None) + (day(f[2]) is None)) for fn, no, f in scanned]
    got = [tuple(r) for r in csv_jobs.parse_dmy_date_job(spark, root).collect()]
    assert normalise(got) == normalise(dates)
    ms = [(fn, no, epoch_ms(day(f[1])), epoch_ms(day(f[2]))) for fn, no, f in scanned]
    got = [tuple(r) for r in csv_jobs.date_to_epoch_ms_job(spark, root).collect()]
    assert normalise(got) == normalise(ms)
    stamps = [(fn, no, day(f[2]), BASE_MS + (day(f[2]) - ANCHOR).days * 86_400_000) for fn, no, f in scanned if day(f[2])]
    got = [tuple(r) for r in csv_jobs.derive_update_time_job(spark, root).collect()]
    assert normalise(got) == normalise(stamps)


def keyword_families(name):
    if name is None:
        return []
    low = name.lower()
    return [f for f, kw in (("ipca", "ipca"), ("pre", "prefixado")) if kw in low]


def test_routing(spark, case):
    root, _, scanned = case
    by_keyword = [(fn, no, fam) for fn, no, f in scanned for fam in keyword_families(f[0])]
    got = [tuple(r) for r in csv_jobs.route_by_keyword_job(spark, root).collect()]
    assert normalise(got) == normalise(by_keyword)
    default = [(fn, no, "ipca" if f[0] is not None and "IPCA" in f[0] else "pre") for fn, no, f in scanned]
    got = [tuple(r) for r in csv_jobs.route_with_default_job(spark, root).collect()]
    assert normalise(got) == normalise(default)
    counts = {}
    for _, _, f in scanned:
        counts[f[0]] = counts.get(f[0], 0) + 1
    conflicts = []
    for name, n in counts.items():
        fams = keyword_families(name)
        keyword = "both" if len(fams) == 2 else (fams[0] if fams else "none")
        dflt = "ipca" if name is not None and "IPCA" in name else "pre"
        if keyword != dflt:
            conflicts.append((name, keyword, dflt, n))
    got = [tuple(r) for r in csv_jobs.routing_rule_conflicts_job(spark, root).collect()]
    assert normalise(got) == normalise(conflicts)


def test_offline_bronze_records(spark, case):
    root, loaded, _ = case
    expected = []
    for _, _, f in loaded:
        tipo = f[0] or None
        topic = "postgres-cotacoes_ipca" if tipo is not None and "IPCA" in tipo else "postgres-cotacoes_pre"
        base = day(f[2])
        stamp = BASE_MS + (base - ANCHOR).days * 86_400_000
        expected.append((topic, *[num(x)[0] for x in f[3:]], epoch_ms(day(f[1])), epoch_ms(base), tipo, stamp))
    got = [tuple(r) for r in csv_jobs.offline_csv_to_bronze_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_silver_export_parses_back(spark, case):
    root = case[0]
    lines = csv_jobs.silver_csv_export_job(spark, root).collect()
    silver = refine_jobs.silver(spark, root).collect()
    assert len(lines) == len(silver)
    parsed = []
    for r in lines:
        f = r["line"].split(";")
        parsed.append((r["family"], f[0] or None, day(f[1]), day(f[2]), *[num(x)[0] for x in f[3:]]))
    expected = []
    for s in silver:
        prices = [None if v is None or v != v else float(f"{v:.2f}") for v in (s[c] for c in ("CompraManha", "VendaManha", "PUCompraManha", "PUVendaManha", "PUBaseManha"))]
        expected.append((s["family"], s["Tipo"], s["Data_Vencimento"], s["Data_Base"], *prices))
    assert normalise(parsed) == normalise(expected)
