"""Topic, capture and catalogue jobs against their reference SQL."""

from __future__ import annotations

import pytest

from bondlake.plans import csv_jobs, landing_jobs
from helpers import assert_matches_reference

CASES = {
    "topic_offset_gaps": landing_jobs.topic_offset_gaps_job,
    "redelivery_report": landing_jobs.redelivery_report_job,
    "capture_backlog": landing_jobs.capture_backlog_job,
    "incremental_capture": landing_jobs.incremental_capture_job,
    "business_day_calendar": csv_jobs.business_day_calendar_job,
    "quote_prices": csv_jobs.quote_prices_job,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    assert_matches_reference(CASES[name](spark, root), root, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_family_overlap(spark, data_dir, scale):
    from bondlake.plans import report_jobs

    root = f"{data_dir}/{scale}"
    assert_matches_reference(report_jobs.family_overlap_report_job(spark, root), root, "family_overlap_report")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["quote_gap_alerts", "price_outlier_report"])
def test_silver_reports(spark, data_dir, scale, name):
    from bondlake.plans import report_jobs

    root = f"{data_dir}/{scale}"
    job = {"quote_gap_alerts": report_jobs.quote_gap_alerts_job, "price_outlier_report": report_jobs.price_outlier_report_job}
    assert_matches_reference(job[name](spark, root), root, name)
