"""Topic schemas that are kept from run to run and grow with the records.

A run first adds every new top-level field that its messages bring, typed by the first value that tells its
type, and saves the schema. Messages whose values have other types than the schema's are then refused with the
fields at fault; all others land in one table per topic with a column per field. Older records show null in
columns that were added later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.operators.topics import MESSAGE_KEY, distinct_messages, json_type_name, with_variant
from bondlake.schemas import RECORD_COLUMNS
from bondlake.session import run_folder

#: Every topic starts with these fields.
FIRST_FIELDS = {c: "string" if c == "Tipo" else "number" for c in RECORD_COLUMNS}
STORE_SCHEMA = "topic string, field string, type string, added int"
#: Column types of the landed tables; objects and arrays keep their JSON text.
COLUMN_TYPES = {"number": "double", "boolean": "boolean"}


def value_kind(value: Column) -> Column:
    """JSON type of a value; the text 'NaN', which stands for a number or a text, is `nan`."""

    def named(variant_type: Column) -> Column:
        is_nan = (variant_type == "STRING") & (F.try_variant_get(value, "$", "string") == "NaN")
        return F.when(is_nan, "nan").otherwise(json_type_name(variant_type))

    # Inside an array's transformation the value's type is found once, though its name takes several comparisons.
    return F.transform(F.array(F.schema_of_variant(value)), named)[0]


def _parsed(messages: DataFrame) -> DataFrame:
    """Each message that is a JSON object once, with its fields' `values` and their `kinds`, read back from storage.

    Parsing costs most of a run, and every later step starts from these rows. They lie in a folder per topic,
    so that landing a topic reads its own messages only.
    """
    folder = run_folder(messages.sparkSession, "parsed_messages")
    values = F.try_variant_get("v", "$", "map<string,variant>").alias("values")
    parsed = with_variant(distinct_messages(messages)).select(*MESSAGE_KEY, "msg_ts", "msg_value", values)
    parsed = parsed.withColumn("kinds", F.transform_values("values", lambda _, value: value_kind(value)))
    parsed.write.partitionBy("topic").parquet(folder)
    # Only objects have a map of values. Filtered before the write, Spark would parse every message once more.
    return messages.sparkSession.read.schema(parsed.schema).parquet(folder).filter("values IS NOT NULL")


def read_store(spark: SparkSession, state: str, run: int) -> DataFrame:
    """The schemas as they stood after a run; none before the first."""
    return spark.read.schema(STORE_SCHEMA).parquet(f"{state}/schemas/run={run}") if run else spark.createDataFrame([], STORE_SCHEMA)


def _grown(known: DataFrame, objects: DataFrame, run: int) -> DataFrame:
    first = F.create_map(*[F.lit(x) for pair in FIRST_FIELDS.items() for x in pair])
    topics = objects.select("topic").distinct().join(known.select("topic").distinct(), "topic", "left_anti")
    started = known.unionByName(topics.select("topic", F.explode(first).alias("field", "type"), F.lit(0).alias("added")))
    met = objects.select("topic", *MESSAGE_KEY[1:], "msg_ts", F.explode("kinds").alias("field", "kind")).filter(~F.col("kind").isin("null", "nan"))
    new = met.groupBy("topic", "field").agg(F.min_by("kind", F.struct("msg_ts", *MESSAGE_KEY[1:])).alias("type"))
    return started.unionByName(new.join(started, ["topic", "field"], "left_anti").withColumn("added", F.lit(run)).select("topic", "field", "type", "added"))


def column_names(fields: list[str]) -> dict[str, str]:
    """A column for each field; names that differ in case only get a number, as Spark's columns ignore case."""
    names, taken = {}, {}
    for field in sorted(fields):
        n = taken[field.lower()] = taken.get(field.lower(), 0) + 1
        names[field] = field if n == 1 else f"{field}_{n}"
    return names


def topic_table(spark: SparkSession, state: str, topic: str, run: int) -> DataFrame:
    """All records of a topic that landed up to a run, with a column for each of its fields."""
    fields = {r["field"]: r["type"] for r in read_store(spark, state, run).filter(F.col("topic") == topic).collect()}
    quoted = {f: "`" + name.replace("`", "``") + "`" for f, name in column_names(list(fields)).items()}
    columns = ", ".join(f"{quoted[f]} {COLUMN_TYPES.get(t, 'string')}" for f, t in sorted(fields.items()))
    return spark.read.schema(f"kafka_partition int, msg_offset bigint, {columns}").option("recursiveFileLookup", "true").parquet(f"{state}/records/{topic}")


def take_run(messages: DataFrame, state: str, run: int) -> DataFrame:
    """Apply run number `run` (from 1) to its messages; `state` holds what the runs before it saved.

    Returns per topic and field of the schema: `type`, `is_new` (added in this run), `n_values` (messages of this
    run with a value there that is not null) and `n_refused` (those whose value has another type).
    """
    spark = messages.sparkSession
    objects = _parsed(messages)
    _grown(read_store(spark, state, run - 1), objects, run).write.parquet(f"{state}/schemas/run={run}")
    store = read_store(spark, state, run)
    types = store.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("field", "type"))).alias("types"))

    def wrong(field: Column, kind: Column) -> Column:
        wanted = F.try_element_at("types", field)
        fits = (kind == "null") | (kind == wanted) | ((kind == "nan") & wanted.isin("number", "string"))
        return wanted.isNotNull() & ~fits

    checked = objects.join(types, "topic").withColumn("at_fault", F.map_keys(F.map_filter("kinds", wrong)))
    checked.filter(F.size("at_fault") > 0).select(*MESSAGE_KEY, F.sort_array("at_fault").alias("at_fault"), "msg_value").write.parquet(f"{state}/refused/run={run}")
    accepted = checked.filter(F.size("at_fault") == 0)
    fields: dict[str, dict[str, str]] = {}
    for r in store.collect():  # as many rows as the topics have fields
        fields.setdefault(r["topic"], {})[r["field"]] = r["type"]
    for topic, of_topic in fields.items():
        columns = [
            F.try_variant_get(F.try_element_at("values", F.lit(f)), "$", COLUMN_TYPES.get(of_topic[f], "string")).alias(name)
            for f, name in column_names(list(of_topic)).items()
        ]
        accepted.filter(F.col("topic") == topic).select("kafka_partition", "msg_offset", *columns).write.parquet(f"{state}/records/{topic}/run={run}")
    seen = checked.select("topic", "at_fault", F.explode("kinds").alias("field", "kind")).filter("kind != 'null'").groupBy("topic", "field").agg(
        F.count("*").alias("n_values"), F.count_if(F.array_contains("at_fault", F.col("field"))).alias("n_refused")
    )
    zero = F.lit(0).cast("long")
    return store.join(seen, ["topic", "field"], "left").select(
        F.lit(run).alias("run"), "topic", "field", "type", (F.col("added") == run).alias("is_new"),
        F.coalesce("n_values", zero).alias("n_values"), F.coalesce("n_refused", zero).alias("n_refused"),
    )
