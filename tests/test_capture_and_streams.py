"""Capture marks, idle polls and landed offset ranges. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import threading

from pyspark.sql import functions as F

from bondlake.operators import topics
from bondlake.plans import landing_jobs
from bondlake.session import run_folder
from bondlake.streaming.topics import new_messages


def quote(year: int):
    at = dt.datetime(year, 1, 1)
    return (1.0, 1.0, 10.0, 10.0, 10.0, at, at, "Bond", at)


def files_of(folder: str) -> list[str]:
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


def test_repeated_old_poll_takes_nothing_anew(spark, small):
    state = run_folder(spark, "old_poll")
    first = landing_jobs.incremental_capture_job(spark, small, state=state).count()
    tables = ("cotacoes_ipca", "cotacoes_pre")
    old = landing_jobs.incremental_capture_job(
        spark, small, low=dict.fromkeys(tables, dt.datetime(2015, 1, 1)), high=dict.fromkeys(tables, dt.datetime(2019, 1, 1)), state=state
    )
    assert first > 0 and old.count() > 0
    assert landing_jobs.incremental_capture_job(spark, small, state=state).count() == 0


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(topics, "OFFSETS_TOGETHER", 7)
    rng = random.Random(1)
    offsets = {p: {rng.randrange(60) for _ in range(45)} for p in (0, 1)}
    rows = [("t", p, o) for p, found in offsets.items() for o in found]
    ranges = topics.offset_ranges(spark.createDataFrame(rows + rows[:5], "topic string, kafka_partition int, msg_offset long")).collect()
    for p, found in offsets.items():
        mine = sorted((r.low, r.high) for r in ranges if r.kafka_partition == p)
        assert {o for low, high in mine for o in range(low, high + 1)} == found
        assert all(a[1] + 1 < b[0] for a, b in zip(mine, mine[1:]))


def test_messages_land_once_over_many_batches(spark):
    bronze, schema = run_folder(spark, "ranges"), "topic string, kafka_partition int, msg_offset long, msg_ts timestamp, msg_value string"
    batches = [range(0, 10), range(5, 20), [3, 19, 25, 25], range(18, 27)]
    landed = []
    for turn, offsets in [*enumerate(batches), (3, batches[3])]:  # the last batch is replayed
        batch = spark.createDataFrame([("t", 0, o, None, "{}") for o in offsets], schema)
        found = [r.msg_offset for r in new_messages(batch, turn, bronze).collect()]
        landed.append(sorted(found))
    assert landed == [list(range(10)), list(range(10, 20)), [25], [*range(20, 25), 26], [*range(20, 25), 26]]
    state = spark.read.parquet(f"{bronze}/_landed/batch=3")
    assert [tuple(r) for r in state.select("low", "high").collect()] == [(0, 26)]
    assert state.filter(F.col("topic") == "t").count() == 1
