"""Delta loads, recovered messages, live lakes, repairs and the Kafka mapping, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from bondlake.operators import  topics
from bondlake.operators.refine import refine_to_silver
from bondlake.operators.series import repairs
from bondlake.schemas import BUSINESS_KEY, PRICE_COLUMNS, RECORD_COLUMNS
from bondlake.sources.tables import read_table
from bondlake.streaming import kafka

KEY = ["source_table", *BUSINESS_KEY]


def load_one_by_one(files, quotes, held=()):
    """Apply the files in turn to a dictionary of quotes; returns it and the counts per file and table."""
    tables, counts = {tuple(r[c] for c in KEY): (tuple(r[c] for c in PRICE_COLUMNS), r["dt_update"]) for r in held}, {}
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_name"])):
        lines = sorted((q for q in quotes if q["file_name"] == f["file_name"]), key=lambda q: q["line_no"])
        new = {tuple(q[c] for c in KEY): tuple(q[c] for c in PRICE_COLUMNS) for q in lines}

        def note(table, what):
            counts.setdefault((f["file_name"], table), dict.fromkeys(("added", "updated", "unchanged", "deleted"), 0))[what] += 1

        if f["header_ok"] and f["load_mode"] == "replace":
            for key in set(tables) - set(new):
                note(key[0], "deleted")
                del tables[key]
        for key, values in new.items():
            what = "added" if key not in tables else "unchanged" if tables[key][0] == values else "updated"
            note(key[0], what)
            if what != "unchanged":
                tables[key] = values, f["stamp"]
    return tables, counts


def as_rows(tables):
    return [(k[0], *v, k[2], k[3], k[1], stamp) for k, (v, stamp) in tables.items()]


def test_only_numbers_sent_as_text_are_recovered(spark):
    # Made-up messages; the second to fourth cannot be recovered.
    values = [
        {"PUCompraManha": "991,38", "PUVendaManha": " 7.5 ", "CompraManha": "NaN", "VendaManha": "", "Tipo": "A", "dt_update": 5},
        {"PUCompraManha": "1.991,38", "PUVendaManha": 1.0},
        {"PUCompraManha": "991,38", "dt_update": "5"},
        {"PUCompraManha": "991,38", "Tipo": 3},
        {"PUCompraManha": 1.0, "Tipo": "accepted"},
    ]
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), None, json.dumps(v)) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_ts timestamp, msg_key string, msg_value string")
    (got,) = topics.recovered_records(topics.classify(log)).collect()
    assert (got["msg_offset"], got["PUCompraManha"], got["PUVendaManha"], got["VendaManha"], got["Tipo"], got["dt_update"]) == (0, 991.38, 7.5, None, "A", 5)
    assert math.isnan(got["CompraManha"]) and got["PUBaseManha"] is None


def test_kafka_rows_become_messages(spark):
    record = spark.range(1).selectExpr("'postgres-x' AS topic", *[f"CAST(NULL AS STRING) AS {c}" for c in RECORD_COLUMNS if c != "Tipo"], "'Título' AS Tipo")
    sent = kafka.outgoing(record)
    assert sent.dtypes == [("topic", "string"), ("value", "binary")]
    rows = sent.selectExpr("CAST(NULL AS BINARY) AS key", "value", "topic", "3 AS partition", "7L AS offset", "timestamp'2024-01-01' AS timestamp")
    got = kafka.messages(rows).first()
    assert (got["kafka_partition"], got["msg_offset"], got["msg_key"], json.loads(got["msg_value"])["Tipo"]) == (3, 7, None, "Título")
    assert json.loads(kafka.starting_offsets({"a": {0: 5}})) == {"a": {"0": 5}} and kafka.starting_offsets("latest") == "latest"
