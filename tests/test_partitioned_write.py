"""The partitioned Silver holds few files per folder."""

from __future__ import annotations

from bondlake.plans import incremental_jobs


def test_a_small_folder_has_one_file(spark, small):
    files = incremental_jobs.silver_partitioned_write_job(spark, small).inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files}) > 1
