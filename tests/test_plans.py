"""Physical plan checks: pushdown, top-1 pre-reduction before the shuffle, no Python evaluation."""

from __future__ import annotations

from bondlake.plans import landing_jobs, refine_jobs
from bondlake.schemas import FAMILIES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan(spark, small):
    # The ranking starts from checkpointed Gold, so Gold's own plan is looked at apart.
    source = refine_jobs.bronze(spark, small)
    for family in FAMILIES:
        gold = plan_text(refine_jobs.family_gold(source, family))
        assert gold.count("WindowGroupLimit") >= 2
        assert "EqualTo(topic," in gold
    ranking = plan_text(refine_jobs.gold_ranking_sql_job(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in gold + ranking
    # Only the counts per unit of price meet in one task.
    assert ranking.count("SinglePartition") == 1
    assert "hashpartitioning(unit" in ranking


def test_refine_pushes_filters_into_scan(spark, small):
    df = refine_jobs.family_gold(refine_jobs.bronze(spark, small), "ipca")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,postgres-cotacoes_ipca)" in formatted
    assert "HashAggregate" in formatted


def test_offset_gaps_avoid_partition_wide_windows(spark, small):
    plan = plan_text(landing_jobs.topic_offset_gaps_job(spark, small))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert "SinglePartition" not in plan


def test_merge_reduces_per_key_before_clustering(spark, small):
    from bondlake.operators import merge

    plan = plan_text(merge.winners(refine_jobs.bronze(spark, small)))
    assert plan.count("WindowGroupLimit") >= 2


def test_late_versions_and_audit_pre_aggregate(spark, small):
    from bondlake.operators import quality

    audit = plan_text(quality.key_version_audit(refine_jobs.bronze(spark, small)))
    assert "partial_" in audit or "Partial" in audit
    late = plan_text(quality.late_versions(refine_jobs.bronze(spark, small)))
    assert "chunk" in late
    # Records are sorted once, with the maxima of earlier chunks among them.
    assert "Join" not in late
