"""Topic, capture, JDBC and Bronze-file jobs: brute-force checks, round trips and laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bondlake.plans import landing_jobs
from bondlake.schemas import RECORD_COLUMNS
from bondlake.session import run_folder
from helpers import normalise


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def distinct_messages(root):
    rows = pq.read_table(os.path.join(root, "topic_messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["kafka_partition"], r["msg_offset"]), r)
    return seen


def test_offset_gaps(spark, root):
    offsets = {}
    for t, p, o in distinct_messages(root):
        offsets.setdefault((t, p), set()).add(o)
    expected = []
    for (t, p), present in offsets.items():
        run = None
        for o in range(min(present), max(present) + 1):
            if o not in present:
                run = [o, o] if run is None else [run[0], o]
            elif run is not None:
                expected.append((t, p, run[0], run[1], run[1] - run[0] + 1))
                run = None
    got = [tuple(r) for r in landing_jobs.topic_offset_gaps_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_quarantine_partitions_messages(spark, root):
    msgs = distinct_messages(root)
    quarantined = landing_jobs.message_quarantine_job(spark, root)
    accepted = landing_jobs.schema_evolution_job(spark, root)
    assert quarantined.count() + accepted.count() == len(msgs)
    reasons = {(r[0], r[1], r[2]): r[3] for r in quarantined.collect()}
    for key, m in msgs.items():
        value = m["msg_value"]
        if value is None:
            assert reasons[key] == "null_value"
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert reasons[key] == "malformed"


def test_redeliveries(spark, root):
    rows = pq.read_table(os.path.join(root, "topic_messages.parquet")).to_pylist()
    groups = {}
    for r in rows:
        groups.setdefault((r["topic"], r["kafka_partition"], r["msg_offset"]), []).append(
            (r["msg_ts"], r["msg_key"], r["msg_value"])
        )
    expected = [(*k, len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1]
    got = [tuple(r) for r in landing_jobs.redelivery_report_job(spark, root).collect()]
    assert normalise(got) == normalise(expected)


def test_topic_json_round_trip(spark, root):
    out = landing_jobs.topic_json_records_job(spark, root)
    src = pq.read_table(os.path.join(root, "source_quotes.parquet")).to_pylist()
    assert out.count() == len(src)
    for r in out.limit(50).collect():
        obj = json.loads(r["value"])
        assert list(obj) == RECORD_COLUMNS
        assert r["topic"].startswith("postgres-")


def test_jdbc_load_replace_replace_append(spark, root):
    out = landing_jobs.jdbc_load_job(spark, root)
    batch = spark.read.parquet(os.path.join(root, "source_quotes.parquet")).filter(
        F.col("source_table") == "cotacoes_ipca"
    ).select(*RECORD_COLUMNS)
    expected = [tuple(r) for r in batch.collect()] * 2
    assert normalise([tuple(r) for r in out.collect()]) == normalise(expected)


def test_second_capture_takes_only_new_rows(spark, root):
    state = run_folder(spark, "capture_state")
    first = landing_jobs.incremental_capture_job(spark, root, state=state).count()
    assert first > 0
    assert landing_jobs.incremental_capture_job(spark, root, state=state).count() == 0


def test_adjoining_capture_bounds_take_each_row_once(spark, root):
    rows = spark.read.parquet(os.path.join(root, "source_quotes.parquet")).filter("dt_update is not null")
    start, middle, end = dt.datetime(1900, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2200, 1, 1)
    tables = [r[0] for r in rows.select("source_table").distinct().collect()]
    parts = [
        landing_jobs.incremental_capture_job(spark, root, dict.fromkeys(tables, a), dict.fromkeys(tables, b))
        for a, b in ((start, middle), (middle, end))
    ]
    got = [tuple(r) for p in parts for r in p.collect()]
    assert normalise(got) == normalise([tuple(r) for r in rows.select("source_table", *RECORD_COLUMNS).collect()])


def test_jdbc_scan_ranges_equal_single_read(spark, root):
    out = landing_jobs.jdbc_scan_job(spark, root, rows_per_range=100)
    batch = spark.read.parquet(os.path.join(root, "source_quotes.parquet")).filter(
        F.col("source_table") == "cotacoes_pre"
    ).select(*RECORD_COLUMNS)
    assert normalise([tuple(r) for r in out.collect()]) == normalise([tuple(r) for r in batch.collect()])


def test_bronze_json_sink_round_trip(spark, root):
    out = landing_jobs.bronze_json_sink_job(spark, root)
    src = spark.read.parquet(os.path.join(root, "bronze_quotes.parquet")).select("topic", *RECORD_COLUMNS)
    assert normalise([tuple(r) for r in out.collect()]) == normalise([tuple(r) for r in src.collect()])


def test_inject_anomalies(spark, root):
    out = {r["kind"]: r for r in landing_jobs.inject_anomalies_job(spark, root).collect()}
    assert set(out) == {"copy", "stale", "correction", "invalid"}
    assert out["stale"]["dt_update"] == out["correction"]["dt_update"] - 2 * 86400000
    assert out["invalid"]["PUCompraManha"] is None and out["invalid"]["dt_update"] == 1782135000000
    offsets = sorted(r["record_offset"] for r in out.values())
    assert offsets == list(range(offsets[0], offsets[0] + 4))
    assert not math.isnan(out["correction"]["PUCompraManha"])
