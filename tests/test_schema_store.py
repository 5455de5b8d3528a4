"""Topic schemas against a plain reading of the same messages."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from bondlake.operators import schema_store
from bondlake.plans import landing_jobs
from bondlake.session import run_folder


def kind(value) -> str:
    names = {bool: "boolean", str: "string", dict: "object", list: "array", type(None): "null"}
    return "nan" if value == "NaN" else names.get(type(value), "number")


def parsed(text):
    def once(pairs):
        assert len({k for k, _ in pairs}) == len(pairs)
        return dict(pairs)

    try:
        value = json.loads(text or "", object_pairs_hook=once)
    except (ValueError, AssertionError):
        return None
    return value if isinstance(value, dict) else None


def expected_rows(messages: list, cut: dt.datetime) -> set[tuple]:
    store, out = {}, set()
    for run in (1, 2):
        mine = {(m.topic, m.kafka_partition, m.msg_offset): m for m in messages if (m.msg_ts < cut) == (run == 1)}
        ordered = [(m.topic, v) for m in sorted(mine.values(), key=lambda m: (m.msg_ts, m.kafka_partition, m.msg_offset)) if (v := parsed(m.msg_value)) is not None]
        new, values, refused = set(), collections.Counter(), collections.Counter()
        for topic, record in ordered:
            fields = store.setdefault(topic, dict(schema_store.FIRST_FIELDS))
            for f, v in record.items():
                if f not in fields and kind(v) not in ("null", "nan"):
                    fields[f] = kind(v)
                    new.add((topic, f))
        for topic, record in ordered:
            for f, v in record.items():
                wanted, k = store[topic].get(f), kind(v)
                values[topic, f] += k != "null"
                refused[topic, f] += wanted is not None and k not in ("null", wanted) and not (k == "nan" and wanted in ("number", "string"))
        out |= {(run, t, f, k, (t, f) in new, values[t, f], refused[t, f]) for t, fields in store.items() for f, k in fields.items()}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schemas_of_all_messages(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    messages = spark.read.parquet(f"{root}/topic_messages.parquet").collect()
    cut = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)
    assert {tuple(r) for r in landing_jobs.topic_schema_store_job(spark, root).collect()} == expected_rows(messages, cut)


def test_new_fields_and_changed_types(spark):
    """Messages made up for this test."""
    schema = "topic string, kafka_partition int, msg_offset long, msg_ts timestamp, msg_value string"
    values = [
        ['{"Tipo": "A", "note": null}', '{"Tipo": "B", "tipo": "b", "odd name`": [1]}', "[1]", None],
        ['{"Tipo": 5}', '{"Tipo": "C", "note": {"x": 1}}', '{"Tipo": "D", "note": "text", "tipo": "NaN"}', '{"CompraManha": "NaN", "tipo": true}'],
    ]
    state = run_folder(spark, "schemas")
    for run, texts in enumerate(values, 1):
        rows = [("t", 0, 10 * run + k, dt.datetime(2020, 1, run), text) for k, text in enumerate(texts)]
        found = {r.field: r for r in schema_store.take_run(spark.createDataFrame(rows, schema), state, run).collect()}
    assert (found["note"].type, found["note"].is_new, found["note"].n_values, found["note"].n_refused) == ("object", True, 2, 1)
    assert (found["tipo"].n_refused, found["Tipo"].n_refused, found["odd name`"].type) == (1, 1, "array")
    refused = spark.read.parquet(f"{state}/refused/run=2").collect()
    assert sorted(r.at_fault for r in refused) == [["Tipo"], ["note"], ["tipo"]]
    landed = schema_store.topic_table(spark, state, "t", 2).orderBy("msg_offset").collect()
    assert [(r.Tipo, r.note) for r in landed] == [("A", None), ("B", None), ("C", '{"x":1}')]


def test_messages_are_parsed_once(spark, small):
    run = schema_store.take_run(landing_jobs.messages(spark, small), run_folder(spark, "schemas"), 1)
    plan = run._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "parquet" in plan and "parse" not in plan.replace("parsed_messages", "")
