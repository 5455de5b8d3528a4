"""A Silver merge that stops at any step loses nothing, and leaves other years' files alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bondlake.operators import merge
from bondlake.plans import refine_jobs
from bondlake.session import run_folder


def state_rows(spark, path):
    return sorted(map(repr, merge.read_state(spark, path).drop("bucket").collect()))


@pytest.mark.parametrize("step", ["write_version", "commit_version"])
def test_interrupted_merge(spark, small, monkeypatch, step):
    bronze = refine_jobs.bronze(spark, small)
    folder = run_folder(spark, "merge_recovery")
    recent = F.col("Data_Base") >= 1_735_689_600_000  # 2025 on
    merge.build_state(bronze.filter(~recent | (F.col("record_offset") % 3 == 0)), f"{folder}/state")
    before = state_rows(spark, f"{folder}/state")

    real = getattr(merge, step)

    def stops(*args):
        if step == "write_version":
            real(*args)  # the files are there, but the merge goes no further
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, step, stops)
    with pytest.raises(RuntimeError):
        merge.merge_batch(spark, f"{folder}/state", bronze.filter(recent), f"{folder}/batch")
    assert state_rows(spark, f"{folder}/state") == before
    monkeypatch.undo()
    for _ in range(2):
        merge.merge_batch(spark, f"{folder}/state", bronze.filter(recent), f"{folder}/batch")
    merge.build_state(bronze, f"{folder}/whole")
    assert state_rows(spark, f"{folder}/state") == state_rows(spark, f"{folder}/whole")
    log = merge.read_log(spark, f"{folder}/state")
    assert log.filter("merge > 1").agg(F.min("period")).first()[0] >= 2025


def test_buckets_double_and_merges_open_current_folders_only(spark, small):
    bronze = refine_jobs.bronze(spark, small)
    folder = run_folder(spark, "merge_buckets")
    part = F.pmod(F.xxhash64("record_offset"), F.lit(4))
    merge.empty_state(spark, f"{folder}/state")
    for k in range(4):
        merge.merge_batch(spark, f"{folder}/state", bronze.filter(part == k), f"{folder}/batch{k}", bucket_rows=20)
        log = merge.read_log(spark, f"{folder}/state").collect()
        opened = merge.read_state(spark, f"{folder}/state").inputFiles()
        assert len(opened) == len(log)
    assert max(r.depth for r in log) > 0
    merge.build_state(bronze, f"{folder}/whole")
    assert state_rows(spark, f"{folder}/state") == state_rows(spark, f"{folder}/whole")
    # A batch that is known already changes nothing.
    assert merge.merge_batch(spark, f"{folder}/state", bronze.filter(part == 0), f"{folder}/again", bucket_rows=20).count() == 0
