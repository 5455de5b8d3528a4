"""Incremental Silver: upsert new Bronze batches without rebuilding untouched keys.

Silver's merge state keeps, per family and business key, the winning Bronze record with its raw epoch
values (versions are never compared on Silver's text form). It is cut by family, quote year and a hash
bucket of the key. A year's buckets are doubled when they hold too many rows, so a bucket stays one
task's work at any volume.

A merge reads the buckets that its batch touches, writes them as a new version beside the old ones, and
then adds one small file to the state's log: the list of all buckets that count, each with its version.
Readers take the last list and open the folders on it, however many merges came before. They see all of a
merge or nothing of it, and a merge that stops at any point loses nothing and can be repeated. Applying a
batch twice changes nothing, and an older version arriving later never displaces a newer one. One writer
at a time may merge into a state. Folders on no current list stay until the operator retires them.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlake.operators.refine import decode_silver_columns, drop_invalid, latest_per_key, silver_columns, version_order, with_family
from bondlake.schemas import BUSINESS_KEY, RECORD_COLUMNS

#: Rows that a bucket holds before its year's buckets are doubled.
BUCKET_ROWS = 2_000_000
#: A year has 2^12 buckets at most.
MOST_DEPTH = 12
PART = ["family", "period", "bucket"]
STATE_COLUMNS = PART + RECORD_COLUMNS
RECORD_SCHEMA = (
    "CompraManha double, VendaManha double, PUCompraManha double, PUVendaManha double, PUBaseManha double, "
    "Data_Vencimento bigint, Data_Base bigint, Tipo string, dt_update bigint"
)
STATE_SCHEMA = f"family string, period int, bucket int, {RECORD_SCHEMA}"
#: `changed` marks the rows that their version brought in, `replaced` holds what stood there before.
VERSION_SCHEMA = f"{STATE_SCHEMA}, changed boolean, replaced struct<{RECORD_SCHEMA.replace(' ', ':').replace(',:', ',')}>"
LOG_SCHEMA = "family string, period int, depth int, bucket int, n_rows bigint, version string, merge bigint"


def quote_year() -> Column:
    """Year of the quote date, 0 if it has none."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("Data_Base") / 86_400_000).cast("int"))
    return F.coalesce(F.year(day), F.lit(0))


def key_slot() -> Column:
    """One of 2^MOST_DEPTH slots by the hash of the business key (null parts hash consistently)."""
    return F.pmod(F.xxhash64(*BUSINESS_KEY), F.lit(1 << MOST_DEPTH)).cast("int")


def winners(bronze: DataFrame) -> DataFrame:
    """Valid Bronze rows reduced to the newest per family and key, with their period and slot."""
    rows = with_family(bronze.select("topic", *RECORD_COLUMNS)).transform(drop_invalid)
    return latest_per_key(rows).select("family", quote_year().alias("period"), key_slot().alias("slot"), *RECORD_COLUMNS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The buckets that count, each with the version and merge that wrote it."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log/turn={last_turn(spark, path)}")


def last_turn(spark: SparkSession, path: str) -> int:
    """Number of the last merge that counts, 0 for an empty state."""
    files = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").inputFiles()
    return max(int(re.search(r"/turn=(\d+)/", f)[1]) for f in files)


def _folder(path: str, part) -> str:
    return f"{path}/data/version={part['version']}/family={part['family']}/period={part['period']}/bucket={part['bucket']}"


def _read_parts(spark: SparkSession, path: str, parts: list) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(VERSION_SCHEMA).option("basePath", f"{path}/data").parquet(*(_folder(path, p) for p in parts))
    return rows.select(*STATE_COLUMNS)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The rows that count."""
    return _read_parts(spark, path, read_log(spark, path).collect())


def commit_version(parts: DataFrame, path: str, turn: int) -> None:
    """Make a list of buckets the current one, by one file."""
    parts.coalesce(1).write.mode("append").parquet(f"{path}/log/turn={turn}")


def empty_state(spark: SparkSession, path: str) -> None:
    """Create an empty merge state."""
    commit_version(spark.createDataFrame([], LOG_SCHEMA), path, 0)


def build_state(bronze: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Create the merge state from a full Bronze batch."""
    empty_state(bronze.sparkSession, path)
    merge_batch(bronze.sparkSession, path, bronze, f"{path}/first_batch", bucket_rows)


def write_version(rows: DataFrame, path: str) -> str:
    """Write buckets of the state as a new version, which does not count yet."""
    version = uuid.uuid4().hex
    rows.repartition(*PART).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", *PART).parquet(f"{path}/data")
    return version


def _depths(held: list, counts: list, bucket_rows: int) -> dict[tuple[str, int], int]:
    """For each family and year of the batch, how often its buckets are doubled once it is merged."""
    rows, depths = {}, {}
    for part in held:
        year = part["family"], part["period"]
        rows[year] = rows.get(year, 0) + part["n_rows"]
        depths[year] = part["depth"]
    for c in counts:
        rows[c["family"], c["period"]] = rows.get((c["family"], c["period"]), 0) + c["count"]
    wanted = lambda year: min(MOST_DEPTH, math.ceil(math.log2(max(1, rows[year] / bucket_rows))))
    return {year: max(depths.get(year, 0), wanted(year)) for year in {(c["family"], c["period"]) for c in counts}}


def merge_batch(spark: SparkSession, state_path: str, batch: DataFrame, staging_path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Upsert a Bronze batch into the state.

    The batch is refined once, into `staging_path`. Returns the rows that changed (`family`, the record's
    columns) with the record that each `replaced`, null for a new key.
    """
    winners(batch).write.mode("overwrite").parquet(staging_path)
    incoming = spark.read.schema(f"family string, period int, slot int, {RECORD_SCHEMA}").parquet(staging_path)
    nothing = spark.createDataFrame([], VERSION_SCHEMA).select("family", *RECORD_COLUMNS, "replaced")
    counts = incoming.groupBy("family", "period", "slot").count().collect()  # bounded: 2^MOST_DEPTH for each year
    if not counts:
        return nothing
    turn = last_turn(spark, state_path) + 1
    held = spark.read.schema(LOG_SCHEMA).parquet(f"{state_path}/log/turn={turn - 1}").collect()
    depths = _depths(held, counts, bucket_rows)
    hit = {(c["family"], c["period"], c["slot"] % (1 << depths[c["family"], c["period"]])) for c in counts}

    def touched(part) -> bool:
        depth = depths.get((part["family"], part["period"]))
        return depth is not None and (depth != part["depth"] or (part["family"], part["period"], part["bucket"]) in hit)

    old = [p for p in held if touched(p)]
    buckets = spark.createDataFrame([(*year, depth) for year, depth in depths.items()], "family string, period int, depth int")
    current = _read_parts(spark, state_path, old).withColumns({"slot": key_slot(), "changed": F.lit(False)}).drop("bucket")
    # Both sides have one row per key, so the second row of a key is what the first one replaces.
    newest_first = Window.partitionBy("family", *BUSINESS_KEY).orderBy(*version_order(), "changed")
    merged = (
        current.unionByName(incoming.withColumn("changed", F.lit(True)))
        .withColumns({"rank": F.row_number().over(newest_first), "next": F.lead(F.struct(*RECORD_COLUMNS)).over(newest_first)})
        .filter("rank = 1")
        .join(buckets, ["family", "period"])
        .withColumns({"bucket": F.expr("slot % shiftleft(1, depth)"), "replaced": F.when(F.col("changed"), F.col("next"))})
    )
    version = write_version(merged.select(*STATE_COLUMNS, "changed", "replaced"), state_path)
    written = spark.read.schema(f"{VERSION_SCHEMA}, version string").option("basePath", f"{state_path}/data").parquet(f"{state_path}/data/version={version}")
    new = written.groupBy(*PART).agg(F.count("*").alias("n_rows")).join(buckets, ["family", "period"]).select(
        "family", "period", "depth", "bucket", "n_rows", F.lit(version).alias("version"), F.lit(turn).cast("long").alias("merge")
    )
    kept = spark.createDataFrame([tuple(p) for p in held if not touched(p)], LOG_SCHEMA)
    commit_version(kept.unionByName(new), state_path, turn)
    return written.filter("changed").select("family", *RECORD_COLUMNS, "replaced")


def silver_view(state: DataFrame) -> DataFrame:
    """Public Silver rows from the merge state."""
    return decode_silver_columns(state).select(*silver_columns())
