"""Jobs between the source tables, the capture topics and the Bronze landing files.

Covers incremental capture with saved marks, JSON record encoding, topic
message quality (quarantine, gaps, redeliveries, field profiles, schema
evolution), JDBC loads and reads, Bronze JSON files, and the
injection of dirty rows used to exercise the quality rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlake.functions.dates import MS_PER_DAY, ntz_literal, ntz_to_epoch_ms
from bondlake.operators import merge, schema_store, topics
from bondlake.schemas import DERIVED_STAMP_BASE_MS, PRICE_COLUMNS, RECORD_COLUMNS, topic_of_table
from bondlake.session import run_folder
from bondlake.sources import bronze_json, jdbc, versions
from bondlake.sources.tables import read_table
from bondlake.streaming import capture

# Stamp given to the injected row with null prices: the derived-stamp base plus a fixed offset.
INVALID_ROW_STAMP_MS = DERIVED_STAMP_BASE_MS + 999_000_000


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def source_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_quotes")


# --- topic message quality --------------------------------------------------------------------


def message_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return topics.quarantined(topics.classify(messages(spark, root)))


def topic_offset_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return topics.offset_gaps(messages(spark, root))


def redelivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return topics.redeliveries(messages(spark, root))


def message_field_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return topics.field_profile(messages(spark, root))


def schema_evolution_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records merged by field name into one table; type changes are refused with a reason.

    The merged schema per topic (fields and JSON types seen) and the refused
    messages with their reasons are written beside each other.
    """
    folder = run_folder(spark, "schema_evolution")
    msgs = messages(spark, root)
    classified = topics.classify(msgs)
    topics.field_profile(msgs).write.parquet(f"{folder}/fields")
    topics.quarantined(classified).write.parquet(f"{folder}/refused")
    for row in spark.read.parquet(f"{folder}/refused").groupBy("reason").count().collect():  # three reasons at most
        print(f"[schema] refused as {row['reason']}: {row['count']} messages, see {folder}/refused")
    return topics.accepted_records(classified)


def topic_schema_store_job(spark: SparkSession, root: str, cut: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Two runs over the topics, before and from `cut` on, that keep each topic's schema between them."""
    state, msgs = run_folder(spark, "topic_schema_store"), messages(spark, root)
    early = F.col("msg_ts") < F.lit(cut).cast("timestamp")
    return schema_store.take_run(msgs.filter(early), state, 1).unionByName(schema_store.take_run(msgs.filter(~early), state, 2))


def quarantine_recovery_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Recover quarantined messages whose only fault is numbers sent as text, and merge them into Silver.

    `state` holds the quarantine and Silver's merge state; a run without one starts
    both from the topic log. Recovered messages leave the quarantine only once they
    are in Silver, so a run that stopped can be repeated, and the next run finds
    none of them again.
    """
    if state is None:
        state = run_folder(spark, "quarantine_recovery")
        classified = topics.classify(messages(spark, root))
        versions.publish(topics.quarantined(classified), f"{state}/quarantine")
        merge.build_state(topics.accepted_records(classified), f"{state}/silver")
    run = f"{state}/runs/{uuid.uuid4().hex}"
    held = versions.read_current(spark, f"{state}/quarantine")
    topics.recovered_records(topics.with_variant(held)).write.parquet(f"{run}/recovered")
    recovered = spark.read.parquet(f"{run}/recovered")
    merge.merge_batch(spark, f"{state}/silver", recovered, f"{run}/staging")
    versions.publish(held.join(recovered, topics.MESSAGE_KEY, "left_anti").select(*held.columns), f"{state}/quarantine")
    return recovered


# --- records on topics -----------------------------------------------------------------------------


def source_as_records(rows: DataFrame) -> DataFrame:
    """Source rows as Bronze record columns: topic from the table, timestamps as epoch ms (UTC)."""
    return rows.select(
        F.concat(F.lit("postgres-"), F.col("source_table")).alias("topic"),
        *PRICE_COLUMNS,
        *[ntz_to_epoch_ms(F.col(c)).alias(c) for c in ("Data_Vencimento", "Data_Base")],
        "Tipo",
        ntz_to_epoch_ms(F.col("dt_update")).alias("dt_update"),
    )


def topic_json_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Each source row as a schemaless JSON record on its topic, and the record decoded back."""
    encoded = bronze_json.to_json_records(source_as_records(source_rows(spark, root)))
    decoded = F.from_json(F.col("value"), bronze_json.BRONZE_RECORD_SCHEMA)
    return encoded.select("topic", "value", *[decoded[c].alias(c) for c in RECORD_COLUMNS])


# --- incremental capture ------------------------------------------------------------------------------


def latest_marks(marks: DataFrame) -> DataFrame:
    """Per source table, the mark of the latest save (ties: the larger mark)."""
    return marks.groupBy("source_table").agg(
        F.max(F.struct("saved_at", "mark_ts")).getField("mark_ts").alias("mark_ts")
    )


def capture_window(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """Rows with low < dt_update <= high; a null low means no lower bound, null stamps never match."""
    lower = F.when(low.isNull(), F.lit(True)).otherwise(F.col("dt_update") > low)
    return rows.filter(lower & (F.col("dt_update") <= high))


def incremental_capture_job(
    spark: SparkSession,
    root: str,
    low: Mapping[str, dt.datetime] | None = None,
    high: Mapping[str, dt.datetime] | None = None,
    state: str | None = None,
) -> DataFrame:
    """One poll per source table from its mark up to a bound fixed before reading.

    `low` and `high` give bounds per table. By default a table starts at the mark
    that an earlier run saved in the folder `state`, else at its stored mark, and
    ends at its newest stamp. The rows are written first and the new mark saved
    after, so a stop before the save repeats the same poll on restart.
    """
    state = state or run_folder(spark, "incremental_capture")
    out = f"{state}/polls/{uuid.uuid4().hex}"
    rows = source_rows(spark, root).select("source_table", *RECORD_COLUMNS)
    stored = latest_marks(read_table(spark, root, "capture_marks"))
    newest = rows.groupBy("source_table").agg(F.max("dt_update").alias("high"))
    rows.limit(0).write.parquet(out)
    for r in newest.join(stored, "source_table", "left").collect():  # a row per source table
        table = r["source_table"]
        start = (low or {}).get(table) or capture.saved_mark(spark, f"{state}/marks", table) or r["mark_ts"]
        end = (high or {}).get(table, r["high"])
        if end is None or (start is not None and end <= start):
            continue
        polled = capture_window(rows.filter(F.col("source_table") == table), ntz_literal(start), ntz_literal(end))
        polled.write.mode("append").parquet(out)
        capture.save_mark(spark, f"{state}/marks", table, end)
    return spark.read.schema(rows.schema).parquet(out)



def capture_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: stored mark, rows waiting above it, rows never capturable, newest stamp, mark regressions."""
    rows = source_rows(spark, root)
    marks = read_table(spark, root, "capture_marks")
    latest = latest_marks(marks)
    order = Window.partitionBy("source_table").orderBy("saved_at", "mark_ts")
    regressions = (
        marks.withColumn("prev", F.lag("mark_ts").over(order))
        .groupBy("source_table")
        .agg(F.count_if(F.col("mark_ts") < F.col("prev")).alias("mark_regressions"))
    )
    tables = rows.select("source_table").union(marks.select("source_table")).distinct()
    with_mark = rows.join(latest, "source_table", "left")
    pending = F.when(F.col("mark_ts").isNull(), F.col("dt_update").isNotNull()).otherwise(
        F.col("dt_update") > F.col("mark_ts")
    )
    counts = with_mark.groupBy("source_table").agg(
        F.count_if(pending).alias("pending_rows"),
        F.count_if(F.col("dt_update").isNull()).alias("uncapturable_rows"),
        F.max("dt_update").alias("max_dt_update"),
    )
    return (
        tables.join(latest, "source_table", "left")
        .join(counts, "source_table", "left")
        .join(regressions, "source_table", "left")
        .fillna(0, ["pending_rows", "uncapturable_rows", "mark_regressions"])
        .select(
            "source_table",
            "mark_ts",
            F.col("pending_rows").cast("long"),
            F.col("uncapturable_rows").cast("long"),
            "max_dt_update",
            F.col("mark_regressions").cast("long"),
        )
    )


# --- JDBC ----------------------------------------------------------------------------------------------



def jdbc_load_job(
    spark: SparkSession, root: str, table: str = "cotacoes_ipca", modes=("replace", "replace", "append"), url: str | None = None
) -> DataFrame:
    """Load the table's source rows once per listed mode, reporting the row count after each load."""
    url = url or jdbc.private_url(spark, "load")
    batch = source_rows(spark, root).filter(F.col("source_table") == table).select(*RECORD_COLUMNS)
    for mode in modes:
        jdbc.load_quotes(batch, url, table, mode)
        print(f"[jdbc load] {mode}: {jdbc.count_rows(spark, url, table)} rows in {table}")
    return jdbc.read_quotes(spark, url, table)


def jdbc_scan_job(
    spark: SparkSession, root: str, table: str = "cotacoes_pre", url: str | None = None, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Read a quote table back in parallel ranges, as many as its row count asks for."""
    if url is None:
        url = jdbc.private_url(spark, "scan")
        batch = source_rows(spark, root).filter(F.col("source_table") == table).select(*RECORD_COLUMNS)
        jdbc.load_quotes(batch, url, table, "replace")
    return jdbc.read_quotes(spark, url, table, ranges=jdbc.sized_ranges(spark, url, table, rows_per_range=rows_per_range))


# --- Bronze files ---------------------------------------------------------------------------------------


def bronze_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_quotes")


def bronze_topics(df: DataFrame) -> list[str]:
    """Topic names present (a handful of rows reach the driver)."""
    return sorted(r[0] for r in df.select("topic").distinct().collect())


def bronze_json_sink_job(spark: SparkSession, root: str, max_records: int = 100_000) -> DataFrame:
    """Write every Bronze record as JSON Lines under its topic folder and read the files back."""
    path = run_folder(spark, "bronze_json_sink")
    records = bronze_records(spark, root)
    names = bronze_topics(records)
    bronze_json.write_topics(records, path, names, max_records)
    return bronze_json.read_topics(spark, path, names)


def inject_anomalies(bronze_df: DataFrame, topic: str = topic_of_table("cotacoes_ipca")) -> DataFrame:
    """Four dirty rows built from the topic's three earliest complete records.

    copy: the first unchanged; stale: the second a day older at half the buy
    price; correction: the second a day newer at 1.001 times the buy price;
    invalid: the third with all unit prices null and a fixed stamp. Products
    are computed on decimals and rounded half away from zero to two places.
    Offsets continue after the topic's largest offset.
    """
    rows = bronze_df.filter(F.col("topic") == topic)
    complete = rows.filter(
        F.col("Tipo").isNotNull()
        & F.col("Data_Vencimento").isNotNull()
        & F.col("Data_Base").isNotNull()
        & F.col("dt_update").isNotNull()
        & F.col("PUCompraManha").isNotNull()
        & F.col("PUVendaManha").isNotNull()
    )
    targets = complete.dropDuplicates(["record_offset"]).orderBy("record_offset").limit(3)
    ranked = targets.withColumn("t", F.row_number().over(Window.orderBy("record_offset")))
    # The topic's largest offset is one scalar; it reaches the driver and returns as a literal.
    top = rows.agg(F.max("record_offset")).first()[0]

    def scaled(factor: str) -> Column:
        price = F.col("PUCompraManha")
        product = F.when(~F.isnan(price), price).try_cast("decimal(30,10)") * F.lit(factor).cast("decimal(10,4)")
        # NaN stays NaN, and prices beyond the decimal's range are multiplied as doubles.
        return F.coalesce(F.round(product, 2).cast("double"), price * F.lit(float(factor)))

    kinds = [
        ("copy", 1, 1, {}),
        ("stale", 2, 2, {"dt_update": F.col("dt_update") - MS_PER_DAY, "PUCompraManha": scaled("0.5")}),
        ("correction", 2, 3, {"dt_update": F.col("dt_update") + MS_PER_DAY, "PUCompraManha": scaled("1.001")}),
        (
            "invalid",
            3,
            4,
            {
                "PUCompraManha": F.lit(None).cast("double"),
                "PUVendaManha": F.lit(None).cast("double"),
                "PUBaseManha": F.lit(None).cast("double"),
                "dt_update": F.lit(INVALID_ROW_STAMP_MS).cast("long"),
            },
        ),
    ]
    frames = []
    for kind, target, step, changes in kinds:
        frames.append(
            ranked.filter(F.col("t") == target)
            .withColumns(changes)
            .select(
                F.lit(kind).alias("kind"),
                "topic",
                (F.lit(top) + step).cast("long").alias("record_offset"),
                *RECORD_COLUMNS,
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def inject_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return inject_anomalies(bronze_records(spark, root))

