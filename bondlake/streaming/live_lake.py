"""A lake whose Silver and Gold follow its Bronze records, batch by batch.

A lake is one folder: `bronze/` with a folder per topic, `silver/` with the merge
state, `gold/` with published versions of Gold. Each batch is merged into Silver,
and Gold is refreshed from the rows that changed. Gold is published together with
the number of the merge it rests on. After a stop between the two steps the
numbers differ, and Gold is then summed up anew from Silver, so taking the same
batch again is always safe. One writer at a time may change a lake.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.operators import gold_totals, merge
from bondlake.operators.series import repairs
from bondlake.schemas import TOPIC_OF_FAMILY
from bondlake.sources import bronze_json, versions
from bondlake.streaming import capture


def open_lake(spark: SparkSession, lake: str) -> None:
    """Create the lake's Silver and Gold, empty, unless an earlier run did."""
    merge.empty_state(spark, f"{lake}/silver")
    spark.createDataFrame([], versions.LOG_SCHEMA).write.mode("append").parquet(f"{lake}/gold/log")
    if versions.current_version(spark, f"{lake}/gold") is None:
        silver = merge.read_state(spark, f"{lake}/silver")
        _publish_gold(gold_totals.totals(silver), silver, lake, merge.last_turn(spark, f"{lake}/silver"))


def _publish_gold(totals: DataFrame, silver: DataFrame, lake: str, turn: int) -> None:
    spark, staged = silver.sparkSession, f"{lake}/staging/totals-{uuid.uuid4().hex}"
    totals.write.parquet(staged)
    totals = spark.read.schema(totals.schema).parquet(staged)
    reached = spark.range(1).select(F.lit(turn).alias("turn"))
    versions.publish_together({"totals": totals, "gold": gold_totals.summary(totals, silver), "reached": reached}, f"{lake}/gold")


def take_batch(lake: str, records: DataFrame) -> None:
    """Merge a batch of Bronze records into Silver and publish the Gold that follows from it."""
    spark = records.sparkSession
    before = merge.last_turn(spark, f"{lake}/silver")
    changes = merge.merge_batch(spark, f"{lake}/silver", records, f"{lake}/staging/batch-{uuid.uuid4().hex}")
    turn = merge.last_turn(spark, f"{lake}/silver")
    reached = versions.read_current(spark, f"{lake}/gold", "reached").first()["turn"]
    if reached == turn:
        return
    silver = merge.read_state(spark, f"{lake}/silver")
    if reached == before:
        totals = gold_totals.refresh(versions.read_current(spark, f"{lake}/gold", "totals"), changes, silver)
    else:
        totals = gold_totals.totals(silver)
    _publish_gold(totals, silver, lake, turn)


def read_gold(spark: SparkSession, lake: str) -> DataFrame:
    """Gold as last published, always one complete version."""
    return versions.read_current(spark, f"{lake}/gold", "gold")


def serve(
    spark: SparkSession,
    sources: Mapping[str, Callable[[], DataFrame]],
    lake: str,
    stop: threading.Event,
    interval: float = 0.5,
    on_round: Callable[[int], None] | None = None,
) -> None:
    """Keep the lake up to date with its source tables until `stop` is set.

    Each poll's records land in Bronze, then reach Silver and Gold, and only then
    is the poll's mark saved. A service that stopped at any point goes on from the
    last mark and takes what came after it once more, without effect on Gold.
    """
    open_lake(spark, lake)
    capture.serve(spark, sources, lake, stop, interval, on_round, lambda records: take_batch(lake, records))


def repair_from_source(source: DataFrame, lake: str) -> DataFrame:
    """Bring quotes from the source tables (as Bronze records) that the lake lost or holds in an older state.

    Silver and Gold are repaired first and the records appended to Bronze last: what
    still differs in Bronze is what an interrupted repair left to do. Returns the
    records of this repair.
    """
    spark, staged, topics = source.sparkSession, f"{lake}/repairs/{uuid.uuid4().hex}", list(TOPIC_OF_FAMILY.values())
    repairs(source, bronze_json.read_topics(spark, f"{lake}/bronze", topics)).write.parquet(staged)
    found = spark.read.schema(f"topic string, {merge.RECORD_SCHEMA}").parquet(staged)
    take_batch(lake, found)
    bronze_json.write_topics(found, f"{lake}/bronze", topics)
    return found
