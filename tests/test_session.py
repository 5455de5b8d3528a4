"""Run folders live under the session's shared checkpoint folder and never collide."""

from __future__ import annotations

from bondlake.session import run_folder, shared_root


def test_run_folders_are_fresh_and_shared(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root + "/bondlake/job/") and b.startswith(root + "/bondlake/job/")
