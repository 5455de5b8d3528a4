"""Bond series over time: monthly returns, version history, break-even inflation, catalogue links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.dates import epoch_ms_to_date
from bondlake.functions.numbers import exact_mean
from bondlake.operators.refine import drop_invalid, latest_per_key, with_family
from bondlake.schemas import BUSINESS_KEY, PRICE_COLUMNS, RECORD_COLUMNS, TOPIC_OF_FAMILY, VERSION_COLUMN

SERIES = ["family", "Tipo", "Data_Vencimento"]
LOWEST = -(2**63)


def topic_of_family() -> Column:
    """The Bronze topic of a row's `family`."""
    return F.create_map(*[F.lit(x) for pair in TOPIC_OF_FAMILY.items() for x in pair])[F.col("family")]


def quoted_rows(silver: DataFrame) -> DataFrame:
    """Silver rows that have a date and a buy price other than NaN."""
    return silver.filter(F.col("Data_Base").isNotNull() & ~F.isnan("PUCompraManha"))


def monthly_returns(silver: DataFrame) -> DataFrame:
    """First, last, lowest and highest buy price of each series and month, and the return since the month before.

    A day with several rows counts with its greatest price. Rows without a date
    or with a NaN price are left out. The return is null without an earlier
    month or where that month closed at zero or below.
    """
    days = quoted_rows(silver).groupBy(*SERIES, "Data_Base").agg(F.max("PUCompraManha").alias("price"))
    months = days.groupBy(*SERIES, F.trunc("Data_Base", "month").alias("month")).agg(
        F.min_by("price", "Data_Base").alias("first_price"),
        F.max_by("price", "Data_Base").alias("last_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.count(F.lit(1)).alias("n_days"),
    )
    before = F.lag("last_price").over(Window.partitionBy(*SERIES).orderBy("month"))
    growth = F.when(F.col("before") > 0, (F.col("last_price") / F.col("before") - 1) * 100)
    return months.withColumn("before", before).withColumn("return_pct", growth).drop("before")


def version_history(bronze: DataFrame) -> DataFrame:
    """Every version of every valid quote with the span of time in which it was current.

    Copies of a version are dropped before the shuffle; the next version's stamp
    then closes each span. The latest version's span is open.
    """
    rows = with_family(bronze.select("topic", *RECORD_COLUMNS)).transform(drop_invalid).filter(F.col(VERSION_COLUMN).isNotNull())
    versions = latest_per_key(rows, key=[*BUSINESS_KEY, VERSION_COLUMN])
    following = F.lead(VERSION_COLUMN).over(Window.partitionBy("family", *BUSINESS_KEY).orderBy(VERSION_COLUMN))
    return versions.withColumn("following", following).select(
        "family",
        *PRICE_COLUMNS,
        epoch_ms_to_date(F.col("Data_Vencimento")).alias("Data_Vencimento"),
        epoch_ms_to_date(F.col("Data_Base")).alias("Data_Base"),
        "Tipo",
        F.timestamp_millis(VERSION_COLUMN).alias("valid_from"),
        F.timestamp_millis("following").alias("valid_to"),
    )


def is_fixed_rate() -> Column:
    """Rows of the fixed-rate family that carry a fixed-rate name and no linked one."""
    name = F.lower("Tipo")
    return (F.col("family") == "pre") & name.contains("prefixado") & ~name.contains("ipca")


def is_linked() -> Column:
    """Rows of the inflation-linked family that carry a linked name and no fixed-rate one."""
    name = F.lower("Tipo")
    return (F.col("family") == "ipca") & name.contains("ipca") & ~name.contains("prefixado")


def mean_rates(silver: DataFrame) -> DataFrame:
    """Mean buy rate of the fixed-rate and of the linked bonds for each quote day and maturity."""
    rate = F.col("CompraManha")
    return (
        silver.filter(F.col("Data_Base").isNotNull() & F.col("Data_Vencimento").isNotNull() & ~F.isnan(rate))
        .select("Data_Base", "Data_Vencimento", F.when(is_fixed_rate(), rate).alias("fixed"), F.when(is_linked(), rate).alias("linked"))
        .groupBy("Data_Base", "Data_Vencimento")
        .agg(exact_mean("fixed", 4).alias("fixed_rate"), exact_mean("linked", 4).alias("linked_rate"))
    )


def breakeven_inflation(silver: DataFrame) -> DataFrame:
    """Per quote day and fixed-rate maturity, the inflation that equals the linked bond of the nearest maturity.

    Both sides are averaged in one aggregate. Each day's maturities are then put
    in order, where the nearest linked one is the last before or the next after;
    of two equally near the earlier counts.
    """
    day = ["Data_Base", "Data_Vencimento"]
    rates = mean_rates(silver)
    partner = F.when(F.col("linked_rate").isNotNull(), F.struct(F.col("Data_Vencimento").alias("maturity"), F.col("linked_rate").alias("rate")))
    per_day = Window.partitionBy("Data_Base")
    earlier = F.last(partner, ignorenulls=True).over(per_day.orderBy("Data_Vencimento").rowsBetween(Window.unboundedPreceding, 0))
    later = F.last(partner, ignorenulls=True).over(per_day.orderBy(F.desc("Data_Vencimento")).rowsBetween(Window.unboundedPreceding, 0))
    paired = rates.withColumns({"earlier": earlier, "later": later}).filter(F.col("fixed_rate").isNotNull())
    to_earlier = F.datediff("Data_Vencimento", F.col("earlier.maturity"))
    to_later = F.datediff(F.col("later.maturity"), F.col("Data_Vencimento"))
    nearest = F.when(F.col("later").isNull() | (to_earlier <= to_later), F.col("earlier")).otherwise(F.col("later"))
    rate = (1 + F.col("fixed_rate") / 100) / (1 + F.col("nearest.rate") / 100) - 1
    return paired.withColumn("nearest", nearest).filter(F.col("nearest").isNotNull()).select(
        *day,
        "fixed_rate",
        F.col("nearest.maturity").alias("linked_maturity"),
        F.col("nearest.rate").alias("linked_rate"),
        F.datediff("nearest.maturity", "Data_Vencimento").alias("gap_days"),
        F.when(F.col("nearest.rate") != -100, rate * 100).alias("breakeven"),
    )


def _plain_name(column: str) -> Column:
    """A bond name without regard to case and outer spaces."""
    return F.lower(F.trim(column))


def link_to_catalogue(bronze: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current quote per catalogued bond and day, and the quotes that match no bond.

    Names match without regard to case and outer spaces, maturities by their UTC
    date. Quotes are reduced to the newest per name, maturity and day before they
    meet the catalogue, so a bond with a large share of the rows weighs little.
    """
    catalogue = instruments.groupBy(
        _plain_name("Tipo").alias("name"), F.col("Data_Vencimento").cast("date").alias("maturity")
    ).agg(F.min("instrument_id").alias("instrument_id"))
    quotes = drop_invalid(with_family(bronze)).filter(F.col("Data_Base").isNotNull())
    quotes = quotes.withColumns({"name": _plain_name("Tipo"), "maturity": epoch_ms_to_date(F.col("Data_Vencimento"))})
    unmatched = quotes.join(catalogue, ["name", "maturity"], "left_anti").select("topic", *RECORD_COLUMNS)
    daily = quotes.withColumn("Data_Base", epoch_ms_to_date(F.col("Data_Base")))
    newest = latest_per_key(daily, key=["name", "maturity", "Data_Base"], partition_by=())
    linked = newest.join(catalogue, ["name", "maturity"]).select("instrument_id", "Data_Base", *PRICE_COLUMNS, VERSION_COLUMN)
    return linked, unmatched


def compare_sides(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Quotes in which two sets of Bronze records differ, with the `status` and the row that each side keeps.

    Both sides go through one aggregate that keeps the greatest row per side, as
    Spark orders structs with nulls lowest and NaN highest.
    """
    rows = source.select(F.lit(True).alias("in_source"), "topic", *RECORD_COLUMNS).unionByName(
        lake.select(F.lit(False).alias("in_source"), "topic", *RECORD_COLUMNS)
    )
    version = F.struct(VERSION_COLUMN, *PRICE_COLUMNS)
    keys = drop_invalid(with_family(rows)).groupBy("family", *BUSINESS_KEY).agg(
        F.max(F.when(F.col("in_source"), version)).alias("source"), F.max(F.when(~F.col("in_source"), version)).alias("lake")
    )
    same = F.lit(True)
    for c in PRICE_COLUMNS:
        same &= F.col(f"source.{c}").eqNullSafe(F.col(f"lake.{c}"))
    stamp = {side: F.coalesce(F.col(f"{side}.{VERSION_COLUMN}"), F.lit(LOWEST)) for side in ("source", "lake")}
    status = (
        F.when(F.col("lake").isNull(), "missing_in_lake")
        .when(F.col("source").isNull(), "missing_in_source")
        .when(same, None)
        .when(stamp["source"] > stamp["lake"], "outdated")
        .when(stamp["source"] < stamp["lake"], "newer_in_lake")
        .otherwise("untracked")
    )
    return keys.withColumn("status", status).filter(F.col("status").isNotNull())


def reconcile(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Quotes in which two sets of Bronze records differ, each judged by the row that Silver would keep."""
    return compare_sides(source, lake).select(
        "family",
        *BUSINESS_KEY,
        "status",
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in (VERSION_COLUMN, "PUCompraManha") for s in ("source", "lake")],
    )


def repairs(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Bronze records that bring the lake in line with the source where it lacks a quote or holds an older state.

    A quote whose values changed without a new stamp is stamped one millisecond
    above the lake's record, so that it outranks it.
    """
    stamp = F.when(F.col("status") == "untracked", F.coalesce(F.col(f"lake.{VERSION_COLUMN}") + 1, F.lit(0))).otherwise(
        F.col(f"source.{VERSION_COLUMN}")
    )
    return (
        compare_sides(source, lake)
        .filter(F.col("status").isin("missing_in_lake", "outdated", "untracked"))
        .select(topic_of_family().alias("topic"), *[F.col(f"source.{c}").alias(c) for c in PRICE_COLUMNS], *BUSINESS_KEY, stamp.alias(VERSION_COLUMN))
        .select("topic", *RECORD_COLUMNS)
    )
