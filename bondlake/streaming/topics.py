"""Structured Streaming over capture-topic messages: landing to Bronze and Silver upserts.

The input is a streaming DataFrame shaped like the topics' log: topic,
kafka_partition, msg_offset, msg_ts, msg_key, msg_value (a Kafka source
renamed, or a folder of exported messages). Both jobs write each micro-batch
with `foreachBatch` into folders named by the batch id. A batch replayed after a
failure overwrites its own folder, so a stop and restart neither loses nor
repeats a message. Landing drops repeated deliveries: with each batch it saves
which offsets have landed so far, as ranges per topic partition, so what it has
to remember stays small however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.operators import merge, topics
from bondlake.schemas import RECORD_COLUMNS

LANDED_COLUMNS = ["kafka_partition", "msg_offset", "msg_ts", "msg_value"]
#: Landed offsets are kept here, under the Bronze root; Spark's readers pass over such names.
RANGES = "_landed"
RANGE_SCHEMA = "topic string, kafka_partition int, low bigint, high bigint"
# Broker times are written with microseconds and an explicit offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_messages(batch: DataFrame, batch_id: int, bronze_root: str) -> DataFrame:
    """The batch's messages that no earlier batch landed, once each; saves the ranges landed with this batch."""
    spark = batch.sparkSession
    landed = spark.createDataFrame([], RANGE_SCHEMA)
    if batch_id:
        landed = spark.read.schema(RANGE_SCHEMA).parquet(f"{bronze_root}/{RANGES}/batch={batch_id - 1}")
    topics.joined_ranges(landed.unionByName(topics.offset_ranges(batch))).coalesce(1).write.mode("overwrite").parquet(f"{bronze_root}/{RANGES}/batch={batch_id}")
    return topics.outside_ranges(topics.distinct_messages(batch), landed)


def land_batch(batch: DataFrame, batch_id: int, bronze_root: str, quarantine_root: str, max_records: int) -> None:
    """Land one micro-batch: JSON objects per topic folder, malformed values quarantined, nulls skipped.

    Each topic's records go to `<topic>/batch=<id>` under the Bronze root; the
    record keeps its topic, partition, offset and broker time beside the
    unchanged value.
    """
    classified = topics.with_variant(new_messages(batch, batch_id, bronze_root)).cache()
    try:
        good = classified.filter(F.col("is_object")).select("topic", *LANDED_COLUMNS)
        present = [r[0] for r in good.select("topic").distinct().collect()]
        for topic in present:
            (
                good.filter(F.col("topic") == topic)
                .write.mode("overwrite")
                .option("maxRecordsPerFile", max_records)
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(f"{bronze_root}/{topic}/batch={batch_id}")
            )
        bad = classified.filter(F.col("msg_value").isNotNull() & ~F.col("is_object"))
        (
            bad.select(*topics.MESSAGE_KEY, F.lit("malformed").alias("reason"), "msg_value")
            .write.mode("overwrite")
            .parquet(f"{quarantine_root}/batch={batch_id}")
        )
    finally:
        classified.unpersist()


def land_messages(
    stream: DataFrame,
    bronze_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_records: int = 100_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing a message stream unchanged as Bronze JSON per topic."""
    # The root can be read before the first message has come.
    stream.sparkSession.createDataFrame([], "msg_value string").write.mode("append").json(bronze_root)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, bronze_root, quarantine_root, max_records))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Landed messages of every topic folder and batch."""
    schema = "topic string, kafka_partition int, msg_offset bigint, msg_ts timestamp, msg_value string"
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(bronze_root)
        .select("topic", *LANDED_COLUMNS)
    )


def read_landed_records(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Landed messages as typed Bronze records, ready to refine; those with changed field types are left out."""
    return topics.accepted_records(topics.classify(read_landed(spark, bronze_root))).select("topic", *RECORD_COLUMNS)


def upsert_batch(
    batch: DataFrame, batch_id: int, state_path: str, staging_root: str, quarantine_root: str, bucket_rows: int
) -> None:
    """Merge one micro-batch's accepted records into the Silver state; quarantine refused ones."""
    spark = batch.sparkSession
    classified = topics.classify(topics.distinct_messages(batch)).cache()
    try:
        topics.quarantined(classified).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
        records = topics.accepted_records(classified).select("topic", *RECORD_COLUMNS)
        merge.merge_batch(spark, state_path, records, f"{staging_root}/batch={batch_id}", bucket_rows)
    finally:
        classified.unpersist()


def upsert_silver(
    stream: DataFrame,
    state_path: str,
    staging_root: str,
    quarantine_root: str,
    checkpoint: str,
    bucket_rows: int = merge.BUCKET_ROWS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping Silver's merge state up to date from a message stream.

    Redeliveries in later batches are harmless here, as merging a record twice
    leaves Silver unchanged, so the stream keeps no state of messages seen.
    """
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, bid: upsert_batch(df, bid, state_path, staging_root, quarantine_root, bucket_rows)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
