"""Kafka topics as source and target: records out as key-less JSON, topics back in as messages.

Spark's Kafka package must be on the session's class path (`spark.jars.packages`).
`messages` gives the rows that `topics.land_messages` and `topics.upsert_silver` take.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.sources.bronze_json import to_json_records


def outgoing(records: DataFrame) -> DataFrame:
    """Bronze records as Kafka takes them: topic and value as bytes, without a key."""
    return to_json_records(records).select("topic", F.encode("value", "UTF-8").alias("value"))


def publish(records: DataFrame, servers: str, options: Mapping[str, str] | None = None) -> None:
    """Write Bronze records to their topics at the brokers `servers` (host:port, comma-separated)."""
    outgoing(records).write.format("kafka").option("kafka.bootstrap.servers", servers).options(**(options or {})).save()


def starting_offsets(start: str | Mapping[str, Mapping[int, int]]) -> str:
    """`earliest`, `latest`, or the first offset by topic and partition, as Spark's Kafka source reads it."""
    return start if isinstance(start, str) else json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in start.items()})


def follow(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str],
    start: str | Mapping[str, Mapping[int, int]] = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The topics as a stream of messages. `start` counts for a new checkpoint only; a restart goes on where it was."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    return messages(reader.option("startingOffsets", starting_offsets(start)).options(**(options or {})).load())


def messages(rows: DataFrame) -> DataFrame:
    """Rows as Kafka delivers them, with key and value as text, under the names of a topic log."""
    return rows.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.decode("key", "UTF-8").alias("msg_key"),
        F.decode("value", "UTF-8").alias("msg_value"),
    )
