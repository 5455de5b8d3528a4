"""Incremental lake maintenance: Silver upserts, Gold refreshes, partitioned Silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlake.operators import gold_totals, merge
from bondlake.plans.refine_jobs import bronze, silver
from bondlake.schemas import RECORD_COLUMNS
from bondlake.session import run_folder


#: Offsets counted together when a topic's median is looked for.
OFFSETS_TOGETHER = 1_000_000


def median_offsets(bronze_df: DataFrame) -> dict[str, int]:
    """Each topic's lower median offset.

    Offsets are counted in ranges first; only the range with the median is then looked at one by one.
    """
    part = F.floor(F.col("record_offset") / OFFSETS_TOGETHER)
    counts: dict[str, list] = {}
    for r in bronze_df.groupBy("topic", part.alias("part")).count().orderBy("topic", "part").collect():
        counts.setdefault(r["topic"], []).append((r["part"], r["count"]))
    medians = {}
    for topic, parts in counts.items():
        left = (sum(n for _, n in parts) + 1) // 2
        for number, n in parts:
            if left <= n:
                break
            left -= n
        inside = bronze_df.filter((F.col("topic") == topic) & (part == number)).groupBy("record_offset").count()
        so_far = inside.withColumn("so_far", F.sum("count").over(Window.orderBy("record_offset")))
        medians[topic] = so_far.filter(F.col("so_far") >= left).agg(F.min("record_offset")).first()[0]
    return medians


def split_by_offset(bronze_df: DataFrame, cuts: Mapping[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Existing part (offset <= C) and new batch (offset > C).

    `cuts` has C for each topic; a topic that it lacks is cut at its lower median offset. The cuts, one number
    per topic, are applied as a literal lookup, so both parts filter at the scan without a join.
    """
    cuts = dict(cuts or {})
    others = bronze_df.filter(~F.col("topic").isin(list(cuts)))
    cuts |= median_offsets(others)
    lookup = F.create_map(*[F.lit(v) for pair in cuts.items() for v in pair]) if cuts else None
    cut = F.try_element_at(lookup, F.col("topic")) if lookup is not None else F.lit(None).cast("long")
    existing = bronze_df.filter(F.col("record_offset") <= cut)
    batch = bronze_df.filter(~(F.col("record_offset") <= cut) | cut.isNull())
    return existing, batch


def silver_upsert_merge_job(spark: SparkSession, root: str, cuts: Mapping[str, int] | None = None) -> DataFrame:
    """Build Silver from each topic's offsets up to its cut, then upsert the later ones."""
    folder = run_folder(spark, "silver_upsert_merge")
    existing, batch = split_by_offset(bronze(spark, root), cuts)
    merge.build_state(existing, f"{folder}/state")
    merge.merge_batch(spark, f"{folder}/state", batch, f"{folder}/staging")
    return merge.silver_view(merge.read_state(spark, f"{folder}/state"))


def gold_incremental_refresh_job(spark: SparkSession, root: str, cuts: Mapping[str, int] | None = None) -> DataFrame:
    """Refresh Gold after a Silver upsert from the rows that the merge changed."""
    folder = run_folder(spark, "gold_incremental_refresh")
    existing, batch = split_by_offset(bronze(spark, root), cuts)
    merge.build_state(existing, f"{folder}/state")
    gold_totals.totals(merge.read_state(spark, f"{folder}/state")).write.parquet(f"{folder}/totals/v1")
    changes = merge.merge_batch(spark, f"{folder}/state", batch, f"{folder}/staging")
    silver_rows = merge.read_state(spark, f"{folder}/state")
    gold_totals.refresh(spark.read.parquet(f"{folder}/totals/v1"), changes, silver_rows).write.parquet(f"{folder}/totals/v2")
    # Gold is published as a new version folder, complete before anyone reads it.
    gold_totals.summary(spark.read.parquet(f"{folder}/totals/v2"), silver_rows).write.parquet(f"{folder}/gold/v2")
    return spark.read.parquet(f"{folder}/gold/v2")


def silver_partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver partitioned by family and quote year; filtered reads prune folders.

    Rows are brought together by folder first, so a folder gets as few files as
    its size asks for; Spark splits a large one over several tasks.
    """
    path = run_folder(spark, "silver_partitioned")
    out = silver(spark, root).withColumn("quote_year", F.year("Data_Base"))
    out = out.hint("rebalance", F.col("family"), F.col("quote_year"))
    out.write.mode("overwrite").partitionBy("family", "quote_year").parquet(path)
    back = spark.read.schema(out.schema).parquet(path)
    return back.select("family", F.col("quote_year").cast("int").alias("quote_year"), *RECORD_COLUMNS)
