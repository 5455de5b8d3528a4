"""Refining a lake in place: each family's own Bronze folder in, one current Silver and Gold out."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.operators import gold as gold_ops
from bondlake.operators.refine import refine_to_silver, version_as_of
from bondlake.plans.refine_jobs import write_family_silver
from bondlake.schemas import GOLD_MEASURES, TOPIC_OF_FAMILY
from bondlake.session import run_folder
from bondlake.sources import compaction, versions
from bondlake.sources.tables import read_table


class FamilyPaths(NamedTuple):
    """Where one family's layers lie; families may have different roots."""

    bronze: str
    silver: str
    gold: str


def refresh_lake(spark: SparkSession, families: Mapping[str, FamilyPaths]) -> dict[str, dict[str, int]]:
    """Refine all Bronze records landed so far and replace each family's Silver and Gold.

    Both layers are published as whole versions, so a run that fails leaves the
    previous ones readable. Read them with `versions.read_current`. Returns the
    raw, invalid, removed and final counts of each family.
    """
    report = {}
    for family, paths in families.items():
        records = compaction.read_compacted(spark, paths.bronze, TOPIC_OF_FAMILY[family])
        report[family] = write_family_silver(records, paths.silver, versions.publish)
        silver = versions.read_current(spark, paths.silver)
        versions.publish(gold_ops.summarize(silver, by=("Tipo",)), paths.gold)
    return report


def read_lake_gold(spark: SparkSession, families: Mapping[str, FamilyPaths]) -> DataFrame:
    """The current Gold of all families."""
    return gold_ops.union_by_name(
        [
            versions.read_current(spark, paths.gold).select(F.lit(family).alias("family"), "Tipo", *GOLD_MEASURES)
            for family, paths in families.items()
        ]
    )


def publish_layers(bronze: DataFrame, place: str) -> str:
    """Refine Bronze and publish both families' Silver and Gold in one step; returns the version."""
    spark, staged = bronze.sparkSession, run_folder(bronze.sparkSession, "staged_silver")
    refine_to_silver(bronze).write.parquet(staged)
    silver = spark.read.parquet(staged)
    return versions.publish_together({"silver": silver, "gold": gold_ops.summarize(silver)}, place)


def lake_versions_job(spark: SparkSession, root: str, until_ms: int = 1_735_689_600_000, place: str | None = None, database: str | None = None) -> DataFrame:
    """Publish the lake as of a past version stamp, then as it is now, then go back to the first.

    After each step Gold is read by its name in Spark's catalogue, as anyone would read it.
    """
    place = place or run_folder(spark, "lake_versions")
    database = database or f"lake_{uuid.uuid4().hex}"
    records, seen = read_table(spark, root, "bronze_quotes"), run_folder(spark, "lake_versions_seen")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{place}/database'")
    first = publish_layers(version_as_of(records, until_ms), place)
    versions.register(spark, place, {name: f"{database}.{name}" for name in ("silver", "gold")})
    steps = [lambda: None, lambda: publish_layers(records, place), lambda: versions.make_current(spark, place, first)]
    for number, step in enumerate(steps, 1):
        step()
        spark.table(f"{database}.gold").withColumn("step", F.lit(number)).write.mode("append").parquet(seen)
    return spark.read.parquet(seen).select("step", "family", "Tipo", *GOLD_MEASURES)
