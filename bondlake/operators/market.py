"""What the market pays and asks: yield curves, a board of running bonds, holding returns, bond indexes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.operators.series import SERIES, is_fixed_rate, is_linked, mean_rates, quoted_rows

TERMS = (1, 2, 3, 5, 7, 10)
HOLDING_DAYS = (30, 180, 365, 1095)


def yield_curve(silver: DataFrame, terms: Sequence[int] = TERMS) -> DataFrame:
    """Rates for standard terms (years of 365 days) off each quote day's fixed-rate and linked bonds.

    Each maturity covers the days up to the next one, on a straight line between
    the two rates. A term beyond the earliest or latest maturity gives no row.
    """
    point = lambda name, rate: F.struct(F.lit(name).alias("curve"), F.col(rate).alias("rate"))
    points = (
        mean_rates(silver)
        .filter(F.col("Data_Vencimento") > F.col("Data_Base"))
        .select("Data_Base", "Data_Vencimento", F.inline(F.array(point("fixed", "fixed_rate"), point("linked", "linked_rate"))))
        .filter(F.col("rate").isNotNull())
    )
    curve = Window.partitionBy("curve", "Data_Base")
    along = curve.orderBy("Data_Vencimento")
    pieces = points.select(
        "curve",
        "Data_Base",
        "rate",
        F.datediff("Data_Vencimento", "Data_Base").alias("start"),
        F.datediff(F.lead("Data_Vencimento").over(along), "Data_Base").alias("end"),
        F.lead("rate").over(along).alias("next_rate"),
        F.count(F.lit(1)).over(curve).alias("n_maturities"),
    )
    read = pieces.withColumn("term_years", F.explode(F.array(*map(F.lit, terms)))).withColumn("past", F.col("term_years") * 365 - F.col("start"))
    slope = (F.col("next_rate") - F.col("rate")) / (F.col("end") - F.col("start"))
    return read.filter((F.col("past") == 0) | ((F.col("past") > 0) & (F.col("term_years") * 365 < F.col("end")))).select(
        "curve",
        "Data_Base",
        "term_years",
        F.when(F.col("past") == 0, F.col("rate")).otherwise(F.col("rate") + slope * F.col("past")).alias("rate"),
        "n_maturities",
    )


def quote_board(silver: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Every bond that still runs on `day` (by default the latest quoted one) with its latest price and how it moved.

    A day's price is its greatest buy price, and the rate the greatest one quoted
    with that price. A change is null without an earlier price above zero.
    """
    days = quoted_rows(silver).groupBy(*SERIES, "Data_Base").agg(F.max(F.struct("PUCompraManha", "CompraManha")).alias("quote"))
    until = F.lit(day) if day else quoted_rows(silver).agg(F.max("Data_Base")).scalar()
    running = days.filter((F.col("Data_Base") <= until) & (F.col("Data_Vencimento") > until)).withColumns(
        {"price": F.col("quote.PUCompraManha"), "last_day": F.max("Data_Base").over(Window.partitionBy(*SERIES))}
    )
    age = F.datediff("last_day", "Data_Base")

    def price_before(least: int):
        return F.max_by(F.when(age >= least, F.col("price")), F.when(age >= least, F.col("Data_Base")))

    board = running.groupBy(*SERIES, "last_day").agg(
        F.max(F.when(age == 0, F.col("quote"))).alias("quote"),
        *[price_before(least).alias(f"before_{name}") for name, least in (("prev", 1), ("30d", 30), ("365d", 365))],
        F.min(F.when(age <= 364, F.col("price"))).alias("low_365d"),
        F.max(F.when(age <= 364, F.col("price"))).alias("high_365d"),
    )
    price = F.col("quote.PUCompraManha")
    change = lambda name: F.when(F.col(f"before_{name}") > 0, (price / F.col(f"before_{name}") - 1) * 100).alias(f"change_{name}_pct")
    return board.select(
        *SERIES, "last_day", F.col("quote.CompraManha").alias("rate"), price.alias("price"), *map(change, ("prev", "30d", "365d")), "low_365d", "high_365d"
    )


def holding_returns(silver: DataFrame, periods: Sequence[int] = HOLDING_DAYS) -> DataFrame:
    """Per series and holding period, the returns of buying on each quoted day and selling after the period.

    The sale is on the first quoted day at least `periods` days later; without
    one there is no purchase. Days are read from the latest back, so that each
    window only grows and a long series takes one pass.
    """
    buy, sell = F.col("PUCompraManha"), F.col("PUVendaManha")
    priced = quoted_rows(silver).filter((buy > 0) & (sell > 0) & ~F.isnan(sell))
    days = priced.groupBy(*SERIES, "Data_Base").agg(F.max(F.struct("PUCompraManha", "PUVendaManha")).alias("quote"))
    latest_first = Window.partitionBy(*SERIES).orderBy(F.desc("day"))

    def sale(period: int):
        sold = F.last("quote.PUVendaManha").over(latest_first.rangeBetween(Window.unboundedPreceding, -period))
        return F.struct(F.lit(period).alias("holding_days"), sold.alias("sold"))

    trades = (
        days.withColumn("day", F.unix_date("Data_Base"))
        .select(*SERIES, F.col("quote.PUCompraManha").alias("paid"), F.array(*map(sale, periods)).alias("sales"))
        .select(*SERIES, "paid", F.inline("sales"))
        .filter(F.col("sold").isNotNull())
        .withColumn("pct", (F.col("sold") / F.col("paid") - 1) * 100)
    )
    return trades.groupBy(*SERIES, "holding_days").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        (F.count_if(F.col("sold") < F.col("paid")) / F.count(F.lit(1))).alias("loss_share"),
        F.min("pct").alias("worst_pct"),
        F.median("pct").alias("median_pct"),
        F.max("pct").alias("best_pct"),
    )


def bond_index(silver: DataFrame) -> DataFrame:
    """One chained daily price index of all fixed-rate bonds and one of all linked bonds, 100 on the first day.

    A series keeps its latest price until the next one and belongs to the index
    from its first to its last priced day. Each day's level moves by the worth
    of the series that belong on that day and on the index day before.
    """
    name = F.when(is_fixed_rate(), "fixed").when(is_linked(), "linked")
    prices = (
        quoted_rows(silver)
        .withColumn("index_name", name)
        .filter(F.col("index_name").isNotNull())
        .groupBy("index_name", *SERIES, "Data_Base")
        .agg(F.max("PUCompraManha").alias("price"))
        .filter(F.col("price") > 0)
    )
    # Index days are numbered, so that the days a series is carried over are a range of numbers.
    days = prices.select("index_name", "Data_Base").distinct()
    days = days.withColumn("day", F.row_number().over(Window.partitionBy("index_name").orderBy("Data_Base")))
    in_order = Window.partitionBy("index_name", *SERIES).orderBy("day")
    spans = prices.join(days, ["index_name", "Data_Base"]).select(
        "index_name",
        "day",
        "price",
        F.lag("price").over(in_order).alias("before"),
        F.coalesce(F.lead("day").over(in_order) - 1, F.col("day")).alias("until"),
    )
    carried = spans.select("index_name", "price", "before", F.col("day").alias("quoted"), F.explode(F.sequence("day", "until")).alias("day"))
    before = F.when(F.col("day") == F.col("quoted"), F.col("before")).otherwise(F.col("price"))
    moves = carried.withColumn("before", before).groupBy("index_name", "day").agg(
        F.sum(F.when(F.col("before").isNotNull(), F.col("price"))).alias("worth"),
        F.sum("before").alias("worth_before"),
        F.count("before").alias("n_series"),
    )
    growth = F.coalesce(F.col("worth") / F.col("worth_before"), F.lit(1.0))
    so_far = Window.partitionBy("index_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return moves.join(days, ["index_name", "day"]).select("index_name", "Data_Base", (100 * F.product(growth).over(so_far)).alias("level"), "n_series")
