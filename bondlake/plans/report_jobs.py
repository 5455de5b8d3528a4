"""Operational reports over the lake, beyond the layers themselves.

- family_overlap_report: bond names that reach both families' Silver (names
  carrying both keywords are routed twice), so Gold users know which names
  appear twice in the cross-family ranking.
- capture_latency: per topic and broker day, how long accepted records took
  from their version stamp to the topic, and how many arrived more than a day
  late, to watch the capture lag that late versions come from.
- price_outlier_report: Silver quotes whose buy unit price departs from the
  median of the neighbouring quotes of the same series by more than a set
  share, to catch mistyped prices before they reach Gold.
- quote_gap_alerts: every weekday missing inside each Silver series, between
  two consecutive quote dates, to drive re-requests of missing source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlake.functions.dates import MS_PER_DAY, epoch_ms_to_date
from bondlake.operators import topics
from bondlake.plans.refine_jobs import silver
from bondlake.sources.tables import read_table


def family_overlap(silver_df: DataFrame) -> DataFrame:
    """Names present in both families' Silver, with each family's row count (null name is one group)."""
    counts = silver_df.groupBy("Tipo").agg(
        F.count_if(F.col("family") == "ipca").alias("n_ipca"),
        F.count_if(F.col("family") == "pre").alias("n_pre"),
    )
    return counts.filter((F.col("n_ipca") > 0) & (F.col("n_pre") > 0))


def family_overlap_report_job(spark: SparkSession, root: str) -> DataFrame:
    return family_overlap(silver(spark, root))


def capture_latency(messages: DataFrame) -> DataFrame:
    """Per topic and UTC broker day: accepted records, unstamped ones, late ones, worst and mean delay."""
    classified = topics.classify(messages).filter(F.col("reason").isNull())
    stamped = classified.select(
        "topic",
        F.unix_millis("msg_ts").alias("arrived_ms"),
        F.try_variant_get(F.col("v"), "$.dt_update", "bigint").alias("dt_update"),
    )
    delay = F.col("arrived_ms") - F.col("dt_update")
    return (
        stamped.withColumn("day", epoch_ms_to_date(F.col("arrived_ms")))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("dt_update").isNull()).alias("n_unstamped"),
            F.count_if(delay > MS_PER_DAY).alias("n_late"),
            F.max(delay).alias("max_delay_ms"),
            F.round(F.avg(delay) / 1000, 3).alias("mean_delay_s"),
        )
    )


def capture_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return capture_latency(read_table(spark, root, "topic_messages"))


def price_outliers(silver_df: DataFrame, neighbours: int = 5, threshold: float = 0.2) -> DataFrame:
    """Quotes whose buy price is more than `threshold` away (relative) from their neighbours' median.

    Neighbours are the `neighbours` quotes before and after in the same series
    (family, Tipo, maturity), ordered by quote date; the quote itself is left
    out. The median is exact: the at most 2 x `neighbours` prices of the bounded
    frame are sorted per row, so memory per row stays bounded whatever the
    series length. NaN and null prices are never outliers or neighbours, and a
    zero median gives no relative deviation.
    """
    series = ["family", "Tipo", "Data_Vencimento"]
    priced = silver_df.filter(F.col("PUCompraManha").isNotNull() & ~F.isnan("PUCompraManha"))
    order = ["Data_Base", "dt_update", "PUCompraManha"]
    before = Window.partitionBy(*series).orderBy(*order).rowsBetween(-neighbours, -1)
    after = Window.partitionBy(*series).orderBy(*order).rowsBetween(1, neighbours)
    both = F.concat(
        F.collect_list("PUCompraManha").over(before), F.collect_list("PUCompraManha").over(after)
    )
    with_neighbours = priced.withColumn("around", F.array_sort(both))
    median = F.expr(
        "CASE WHEN size(around) = 0 THEN NULL "
        "WHEN size(around) % 2 = 1 THEN around[size(around) DIV 2] "
        "ELSE (around[size(around) DIV 2 - 1] + around[size(around) DIV 2]) / 2 END"
    )
    out = with_neighbours.withColumn("median_neighbours", median).withColumn(
        "deviation", F.try_divide(F.col("PUCompraManha") - F.col("median_neighbours"), F.abs(F.col("median_neighbours")))
    )
    return out.filter(F.abs(F.col("deviation")) > threshold).select(
        *series, "Data_Base", "PUCompraManha", "median_neighbours", F.round("deviation", 6).alias("deviation")
    )


def price_outlier_report_job(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(silver(spark, root))


def quote_gaps(silver_df: DataFrame) -> DataFrame:
    """One row per weekday missing between consecutive quote dates of a series.

    Series are (family, Tipo, maturity), dates are Silver's distinct quote
    dates. Each gap is expanded with `sequence` and filtered to Monday-Friday;
    `gap_start` and `gap_end` are the quoted dates around it.
    """
    series = ["family", "Tipo", "Data_Vencimento"]
    days = silver_df.filter(F.col("Data_Base").isNotNull()).select(*series, "Data_Base").distinct()
    previous = F.lag("Data_Base").over(Window.partitionBy(*series).orderBy("Data_Base"))
    gaps = days.withColumn("gap_start", previous).filter(F.datediff("Data_Base", "gap_start") > 1)
    missing = F.filter(
        F.sequence(F.date_add("gap_start", 1), F.date_sub("Data_Base", 1)), lambda d: F.weekday(d) < 5
    )
    return gaps.select(
        *series, "gap_start", F.col("Data_Base").alias("gap_end"), F.explode(missing).alias("missing_day")
    )


def quote_gap_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return quote_gaps(silver(spark, root))
