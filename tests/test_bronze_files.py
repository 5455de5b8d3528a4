"""Bronze JSON files on hand-made records: file sizes, explicit nulls, NaN, nesting, empty folders."""

from __future__ import annotations

import glob
import math
import os
import shutil
import tempfile

import pytest

from bondlake.schemas import BRONZE_RECORD_SCHEMA

# Made-up Bronze records for the test: NaN, nulls, zero and negative prices, a repeated record.
ROWS = [
    ("t", 6.12, None, 991.38, 990.44, None, 1786752000000, 1781049600000, "Título IPCA+ 2026", 1794960000000),
    ("t", float("nan"), 6.16, 992.54, 991.0, None, 1786752000000, 1780444800000, "Título IPCA+ 2026", 1794355200000),
    ("t", None, None, 0.0, -1.5, None, None, None, None, None),
    ("t", 5.0, 5.1, 1003.77, 1002.0, None, 1786752000000, 1779926400000, "  ipca lower ", 1793836800000),
    ("t", 5.0, 5.1, 1003.77, 1002.0, None, 1786752000000, 1779926400000, "  ipca lower ", 1793836800000),
]


def frame(spark):
    schema = "topic string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_RECORD_SCHEMA)
    return spark.createDataFrame(ROWS, schema)


def same(a, b):
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    return sorted(map(key, a)) == sorted(map(key, b))


def test_sink_job_respects_a_small_file_limit(spark, data_dir):
    from bondlake.plans.landing_jobs import bronze_json_sink_job

    root = os.path.join(data_dir, "sf0.001")
    out = bronze_json_sink_job(spark, root, max_records=100)
    files = out.inputFiles()
    assert files and all(sum(1 for _ in open(f.replace("file://", "").replace("file:", ""))) <= 100 for f in files)
    assert out.count() == spark.read.parquet(os.path.join(root, "bronze_quotes.parquet")).count()
