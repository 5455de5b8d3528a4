"""Source choice, JSON records and injected rows against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from bondlake.plans import csv_jobs, landing_jobs
from bondlake.schemas import PRICE_COLUMNS, RECORD_COLUMNS
from helpers import normalise


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_source_fallback(spark, root):
    files = pq.read_table(os.path.join(root, "csv_files.parquet")).to_pylist()
    readable = {f["fallback_uri"] for f in files if f["fallback_uri"] is not None}
    expected = []
    for f in files:
        if f["primary_uri"] in readable:
            expected.append((f["file_name"], f["primary_uri"], "primary"))
        elif f["fallback_uri"] is not None and f["fallback_uri"] in readable:
            expected.append((f["file_name"], f["fallback_uri"], "fallback"))
        else:
            expected.append((f["file_name"], None, "none"))
    got = [tuple(r) for r in csv_jobs.source_fallback_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def ms(ts):
    if ts is None:
        return None
    delta = ts - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def test_topic_json_records(spark, root):
    rows = pq.read_table(os.path.join(root, "source_quotes.parquet")).to_pylist()
    got = landing_jobs.topic_json_records_job(spark, root).collect()
    expected = []
    for r in rows:
        expected.append(("postgres-" + r["source_table"], *[r[c] for c in PRICE_COLUMNS],
                         ms(r["Data_Vencimento"]), ms(r["Data_Base"]), r["Tipo"], ms(r["dt_update"])))
    assert normalise([tuple(g)[:1] + tuple(g)[2:] for g in got]) == normalise(expected)
    for g in got:
        obj = json.loads(g["value"])
        assert list(obj) == RECORD_COLUMNS
        for c in PRICE_COLUMNS:
            v = obj[c]
            assert (v == "NaN" and math.isnan(g[c])) or v == g[c]


def half_up(x, factor):
    return float((Decimal(repr(x)) * Decimal(factor)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_inject_anomalies(spark, root):
    rows = pq.read_table(os.path.join(root, "bronze_quotes.parquet")).to_pylist()
    topic = "postgres-cotacoes_ipca"
    mine = [r for r in rows if r["topic"] == topic]
    complete = {}
    for r in mine:
        if all(r[c] is not None for c in ("Tipo", "Data_Vencimento", "Data_Base", "dt_update", "PUCompraManha", "PUVendaManha")):
            complete.setdefault(r["record_offset"], r)
    t1, t2, t3 = (complete[k] for k in sorted(complete)[:3])
    top = max(r["record_offset"] for r in mine)

    def fields(r, **changes):
        return tuple(changes.get(c, r[c]) for c in RECORD_COLUMNS)

    expected = [
        ("copy", topic, top + 1, *fields(t1)),
        ("stale", topic, top + 2, *fields(t2, dt_update=t2["dt_update"] - 86_400_000, PUCompraManha=half_up(t2["PUCompraManha"], "0.5"))),
        ("correction", topic, top + 3, *fields(t2, dt_update=t2["dt_update"] + 86_400_000, PUCompraManha=half_up(t2["PUCompraManha"], "1.001"))),
        ("invalid", topic, top + 4, *fields(t3, PUCompraManha=None, PUVendaManha=None, PUBaseManha=None, dt_update=1781136000000 + 999000000)),
    ]
    got = [tuple(r) for r in landing_jobs.inject_anomalies_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_preview_rows_come_from_the_table(spark, root):
    from collections import Counter

    from bondlake.plans.refine_jobs import preview_job

    def key(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    preview = preview_job(spark, root)
    assert preview.columns == ["topic", "record_offset"] + RECORD_COLUMNS
    got = Counter(key(tuple(r)) for r in preview.collect())
    table = Counter(key(tuple(r.values())) for r in pq.read_table(os.path.join(root, "bronze_quotes.parquet")).to_pylist())
    assert sum(got.values()) == min(5, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())
