"""Data-quality reports over Bronze and Silver.

All reports pre-aggregate per business key (or finer) before any shuffle on a
coarser grouping, so the hot bond name never lands as raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.dates import is_weekday
from bondlake.operators.refine import is_valid, with_family
from bondlake.schemas import BUSINESS_KEY, PRICE_COLUMNS, RECORD_COLUMNS, TOPIC_OF_FAMILY

_WEEK_ANCHOR = "1900-01-01"  # a Monday


def per_key_counts(bronze: DataFrame) -> DataFrame:
    """Rows and valid rows per (family, business key); the basis of the funnel."""
    return (
        with_family(bronze)
        .groupBy("family", *BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("raw"), F.count_if(is_valid()).alias("valid"))
    )


def funnel(bronze: DataFrame, by: Sequence[str] = ("family",)) -> DataFrame:
    """raw, invalid, removed and final counts; raw = invalid + removed + final.

    A key contributes one final row when it has at least one valid row, which
    is exactly what the top-1-per-key refine keeps.
    """
    keyed = per_key_counts(bronze)
    return (
        keyed.groupBy(*by)
        .agg(
            F.sum("raw").alias("raw"),
            F.sum(F.col("raw") - F.col("valid")).alias("invalid"),
            F.count_if(F.col("valid") > 0).alias("final"),
        )
        .withColumn("removed", F.col("raw") - F.col("invalid") - F.col("final"))
        .select(*by, "raw", "invalid", "removed", "final")
    )


def family_counts(bronze: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Row counts overall and per family topic, with case-sensitive name-prefix counts.

    One pass with conditional counts, then `stack` turns the single row into
    one row per scope.
    """
    scopes = {"all": F.lit(True)}
    scopes.update({fam: F.col("topic") == topic for fam, topic in TOPIC_OF_FAMILY.items()})
    aggs = []
    for scope, cond in scopes.items():
        aggs.append(F.count_if(cond).alias(f"{scope}__n_rows"))
        for label, prefix in prefixes.items():
            aggs.append(F.count_if(cond & F.col("Tipo").startswith(prefix)).alias(f"{scope}__{label}"))
    wide = bronze.agg(*aggs)
    names = ["n_rows"] + list(prefixes)
    parts = []
    for scope in scopes:
        parts.append(f"'{scope}'")
        parts.extend(f"`{scope}__{n}`" for n in names)
    stack = f"stack({len(scopes)}, {', '.join(parts)}) AS (scope, {', '.join(names)})"
    return wide.selectExpr(stack)


def key_version_audit(bronze: DataFrame) -> DataFrame:
    """Per family and business key: rows, invalid rows, distinct versions, newest valid stamp, kept price.

    Both steps aggregate map-side first: identical rows collapse before the
    first shuffle, and each task sends one partial summary per key before the
    second, so a key holding a large share of the rows never arrives as raw
    rows in a single task.
    """
    rows = with_family(bronze).select("family", *RECORD_COLUMNS)
    distinct_rows = rows.groupBy("family", *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    valid = is_valid()
    ordered = F.struct(
        *[F.col("dt_update").alias("v")] + [F.col(c).alias(f"t{i}") for i, c in enumerate(PRICE_COLUMNS)]
    )
    return distinct_rows.groupBy("family", *BUSINESS_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(~valid, F.col("copies")).otherwise(0)).alias("n_invalid"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.when(valid, F.col("dt_update"))).alias("max_dt_update"),
        F.max(F.when(valid, ordered)).getField("t2").alias("kept_PUCompraManha"),
    )


def late_versions(bronze: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Records that landed after a newer version of their key had landed in the same topic.

    "Newer earlier" is a prefix maximum of dt_update in offset order per
    (topic, key). To keep a hot key from landing in one task, offsets are cut
    into chunks. A chunk starts with a row that carries the maximum of all
    earlier chunks, so one sorted pass over the chunk finds both.
    """
    key, offset = ["topic", *BUSINESS_KEY], F.col("record_offset")
    records = bronze.filter(F.col("dt_update").isNotNull()).select(
        *key, (offset - F.pmod(offset, F.lit(chunk))).alias("chunk"), "record_offset", "dt_update"
    )
    before = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = records.groupBy(*key, "chunk").agg(F.max("dt_update").alias("chunk_max"))
    carried = chunk_max.select(
        *key, "chunk", F.lit(None).cast("long").alias("record_offset"), F.max("chunk_max").over(before).alias("dt_update")
    ).filter(F.col("dt_update").isNotNull())
    earlier = Window.partitionBy(*key, "chunk").orderBy(offset.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # A copy has its original's version, so copies make no record late and are dropped among the late ones only.
    return (
        records.unionByName(carried)
        .withColumn("newer_dt_update", F.max("dt_update").over(earlier))
        .filter(F.col("record_offset").isNotNull() & (F.col("newer_dt_update") > F.col("dt_update")))
        .select("topic", "record_offset", *BUSINESS_KEY, "dt_update", "newer_dt_update")
        .distinct()
    )


def weekdays_before(date, anchor: str = _WEEK_ANCHOR):
    """Number of Monday-to-Friday dates from the anchor Monday up to, not including, `date`."""
    n = F.datediff(date, F.to_date(F.lit(anchor))).cast("long")
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def series_coverage(silver: DataFrame) -> DataFrame:
    """Quoted weekdays versus weekdays between the first and last quote of each series."""
    series = ["family", "Tipo", "Data_Vencimento"]
    dated = silver.filter(F.col("Data_Base").isNotNull())
    out = dated.groupBy(*series).agg(
        F.min("Data_Base").alias("first_day"),
        F.max("Data_Base").alias("last_day"),
        F.count_distinct(F.when(is_weekday(F.col("Data_Base")), F.col("Data_Base"))).alias("n_quoted"),
    )
    n_weekdays = weekdays_before(F.date_add(F.col("last_day"), 1)) - weekdays_before(F.col("first_day"))
    return (
        out.withColumn("n_weekdays", n_weekdays.cast("long"))
        .withColumn("n_missing", F.col("n_weekdays") - F.col("n_quoted"))
        .select(*series, "first_day", "last_day", "n_quoted", "n_weekdays", "n_missing")
    )


def unlisted_series(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Silver series whose exact (Tipo, maturity) is not in the catalogue.

    The catalogue side is small and AQE turns the anti-join into a broadcast
    join only when its measured size is under the broadcast threshold.
    """
    series = silver.groupBy("family", "Tipo", "Data_Vencimento").agg(F.count(F.lit(1)).alias("n_quotes"))
    catalogue = instruments.select("Tipo", "Data_Vencimento").dropDuplicates()
    return series.join(catalogue, on=["Tipo", "Data_Vencimento"], how="left_anti").select(
        "family", "Tipo", "Data_Vencimento", "n_quotes"
    )


def ordered_head(df: DataFrame, order: Sequence, n: int, partition_by: Sequence[str] = ("family",)) -> DataFrame:
    """First n rows per partition in a total order, with a 1-based `position`."""
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn("position", F.row_number().over(window)).filter(F.col("position") <= n)
