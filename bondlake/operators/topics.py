"""Capture-topic messages: parsing, type checks, quarantine, gaps, redeliveries, field profiles.

Message values are schemaless JSON objects. They are parsed once into Spark's
VARIANT type (`try_parse_json`), so each field's JSON type can be checked and
extracted by built-in expressions, with no Python per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.numbers import is_bad_decimal_comma, parse_decimal_comma
from bondlake.schemas import OPTIONAL_RECORD_FIELDS, PRICE_COLUMNS, RECORD_COLUMNS

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
DATE_FIELDS = ["Data_Vencimento", "Data_Base", "dt_update"]
# Optional numeric fields that newer records may carry.
EXTRA_NUMBER_FIELDS = list(OPTIONAL_RECORD_FIELDS)
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are full copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def with_variant(messages: DataFrame) -> DataFrame:
    """Add the parsed value (`v`, null when not exactly one JSON value) and whether it is an object.

    The parser ignores what follows a complete value, so the text must also parse as an array's only
    element and as a field's value; nothing but a single value does both. An object that repeats a
    field name is not valid.
    """
    text = F.col("msg_value")
    field = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return messages.withColumn("v", F.when(alone, field)).withColumn(
        "is_object", F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
    )


def field_type(field: str) -> Column:
    """Variant type name of a top-level field: 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.try_variant_get(F.col("v"), f"$.{field}", "variant"))


def json_type_name(variant_type: Column) -> Column:
    """JSON type of a variant type name: array, boolean, null, number, object or string."""
    return (
        F.when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "STRING", "string")
        .otherwise("number")
    )


def _is_number(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES)


def _type_column(field: str) -> str:
    return f"_type_{field}"


def with_field_types(df: DataFrame) -> DataFrame:
    """Add each known field's variant type once, so later checks reuse it."""
    return df.withColumns({_type_column(f): field_type(f) for f in RECORD_COLUMNS + EXTRA_NUMBER_FIELDS})


def type_compatible(field: str) -> Column:
    """Whether a field's JSON type is acceptable for its declared column (absent or null always are)."""
    t = F.col(_type_column(field))
    absent = t.isNull() | (t == "VOID")
    if field in PRICE_COLUMNS or field in EXTRA_NUMBER_FIELDS:
        nan_text = (t == "STRING") & (F.try_variant_get(F.col("v"), f"$.{field}", "string") == "NaN")
        ok = _is_number(t) | nan_text
    elif field in DATE_FIELDS:
        ok = t.isin(*_INTEGER_TYPES)
    else:
        ok = t == "STRING"
    return absent | ok


def all_types_compatible() -> Column:
    cond = F.lit(True)
    for field in RECORD_COLUMNS + EXTRA_NUMBER_FIELDS:
        cond = cond & type_compatible(field)
    return cond


def rejection_reason() -> Column:
    """First reason a message cannot become a Bronze record, or null."""
    return (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(~F.col("is_object"), "malformed")
        .when(~all_types_compatible(), "type_mismatch")
    )


def classify(messages: DataFrame) -> DataFrame:
    """Distinct messages with their parsed value and rejection reason (null when accepted).

    Classification runs before repeated deliveries are dropped: copies are
    identical, so the outcome is the same, and the parsing work stays in the
    scan stage, parallel over the input splits, instead of after the shuffle.
    """
    typed = with_field_types(with_variant(messages))
    classified = typed.withColumn("reason", rejection_reason())
    return distinct_messages(classified.drop(*[_type_column(f) for f in RECORD_COLUMNS + EXTRA_NUMBER_FIELDS]))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason", "msg_value")


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted messages as typed record columns, fields matched by name; 'NaN' text becomes NaN."""
    typed = []
    for c in PRICE_COLUMNS:
        typed.append(F.try_variant_get(F.col("v"), f"$.{c}", "double").alias(c))
    for c in ("Data_Vencimento", "Data_Base"):
        typed.append(F.try_variant_get(F.col("v"), f"$.{c}", "bigint").alias(c))
    typed.append(F.try_variant_get(F.col("v"), "$.Tipo", "string").alias("Tipo"))
    typed.append(F.try_variant_get(F.col("v"), "$.dt_update", "bigint").alias("dt_update"))
    for c in EXTRA_NUMBER_FIELDS:
        typed.append(F.try_variant_get(F.col("v"), f"$.{c}", "double").alias(c))
    return classified.filter(F.col("reason").isNull()).select(*MESSAGE_KEY, *typed)


def recovered_records(classified: DataFrame) -> DataFrame:
    """Messages refused only for numbers sent as text, as typed record columns.

    The text may carry a decimal comma or point. A message with any other value of
    a wrong type, or with text that is no plain number, is not among them. Each
    field is read in a row of its own, and the rows are then put together again.
    """
    value, kind, text, field = F.col("value"), F.col("kind"), F.col("text"), F.col("field")
    refused = classified.filter(F.col("reason") == "type_mismatch")
    fields = refused.select(*MESSAGE_KEY, F.explode(F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("field", "value")).select(
        *MESSAGE_KEY,
        "field",
        F.schema_of_variant(value).alias("kind"),
        F.try_variant_get(value, "$", "string").alias("text"),
        F.try_variant_get(value, "$", "double").alias("number"),
        F.try_variant_get(value, "$", "bigint").alias("whole"),
    )
    readable = (
        F.when(kind == "VOID", True)
        .when(field.isin(PRICE_COLUMNS + EXTRA_NUMBER_FIELDS), _is_number(kind) | ((kind == "STRING") & ~is_bad_decimal_comma(text)))
        .when(field.isin(DATE_FIELDS), kind.isin(*_INTEGER_TYPES))
        .when(field == "Tipo", kind == "STRING")
        .otherwise(True)
    )
    number = F.when((kind == "STRING") & (text != "NaN"), parse_decimal_comma(text)).otherwise(F.col("number"))
    read = {"Tipo": "text"} | {c: "whole" for c in DATE_FIELDS}
    records = fields.withColumns({"readable": readable, "number": number}).groupBy(*MESSAGE_KEY).agg(
        F.bool_and("readable").alias("readable"),
        *[F.max(F.when(field == c, F.col(read.get(c, "number")))).alias(c) for c in RECORD_COLUMNS + EXTRA_NUMBER_FIELDS],
    )
    return records.filter("readable").drop("readable")


def field_profile(messages: DataFrame) -> DataFrame:
    """Per topic and top-level field: messages having it, nulls, JSON types, first and last seen.

    Object fields are exploded per message and aggregated with partial
    aggregation; the set of JSON types per field has at most six members.
    """
    objects = with_variant(distinct_messages(messages)).filter(F.col("is_object"))
    fields = objects.select(
        "topic", "msg_ts", F.explode(F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("field", "value")
    ).withColumn("json_type", json_type_name(F.schema_of_variant(F.col("value"))))
    return fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("json_type") == "null").alias("n_null"),
        F.sort_array(F.collect_set("json_type")).alias("json_types"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )


def offset_gaps(messages: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Maximal runs of offsets missing strictly between each partition's smallest and largest offset.

    Each offset is compared with the next one inside its chunk of offsets, and
    each chunk's last offset with the next chunk's first. One shuffle on
    (partition, chunk) serves both, so a partition with billions of offsets
    never lands in one task; only one row per chunk is ordered per partition.
    """
    part = ["topic", "kafka_partition"]
    offset = F.col("msg_offset")
    present = (
        messages.select(*part, "msg_offset", (offset - F.pmod(offset, F.lit(chunk))).alias("chunk"))
        .repartition(*part, "chunk")
        .distinct()
    )
    following = F.lead("msg_offset").over(Window.partitionBy(*part, "chunk").orderBy("msg_offset"))
    inside = present.select(*part, offset.alias("last"), following.alias("next"))
    chunks = present.groupBy(*part, "chunk").agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    next_first = F.lead("first").over(Window.partitionBy(*part).orderBy("chunk"))
    between = chunks.select(*part, "last", next_first.alias("next"))
    return (
        inside.unionByName(between)
        .filter(F.col("next") > F.col("last") + 1)
        .select(
            *part,
            (F.col("last") + 1).alias("gap_start"),
            (F.col("next") - 1).alias("gap_end"),
            (F.col("next") - F.col("last") - 1).alias("n_missing"),
        )
    )


def redeliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the copy count and whether all copies agree.

    Deliveries are first counted per (topic, partition, offset), which shuffles
    only the narrow key; message values are then compared for the repeated keys
    alone (a semi-join), so the bulk of the log never moves with its values.
    """
    counts = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    repeated = messages.join(counts.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    variants = repeated.groupBy(*MESSAGE_KEY, "msg_ts", "msg_key", "msg_value").agg(F.count(F.lit(1)).alias("n"))
    agreement = variants.groupBy(*MESSAGE_KEY).agg((F.count(F.lit(1)) == 1).alias("same_value"))
    return counts.join(agreement, MESSAGE_KEY).select(*MESSAGE_KEY, "copies", "same_value")


#: Offsets whose runs one task looks for.
OFFSETS_TOGETHER = 1_000_000


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Runs of consecutive offsets: `topic`, `kafka_partition`, `low` and `high`."""
    offset = F.col("msg_offset")
    single = messages.select("topic", "kafka_partition", offset.alias("low"), offset.alias("high"), F.floor(offset / OFFSETS_TOGETHER).alias("part")).distinct()
    return joined_ranges(joined_ranges(single, "part"))


def joined_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that overlap or follow each other, as one; with `within`, only where these columns are equal."""
    partition = ["topic", "kafka_partition", *within]
    in_order = Window.partitionBy(*partition).orderBy("low", "high")
    before = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("low") <= before + 1, 0).otherwise(1)
    numbered = ranges.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*partition, "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).select("topic", "kafka_partition", "low", "high")


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset is in none of the ranges."""
    same = (messages["topic"] == ranges["topic"]) & (messages["kafka_partition"] == ranges["kafka_partition"])
    return messages.join(ranges, same & messages["msg_offset"].between(ranges["low"], ranges["high"]), "left_anti")
