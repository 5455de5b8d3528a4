"""Jobs from landed Bronze quotes to Silver, Gold and the bond ranking.

Every job takes the Spark session and the folder holding the input tables,
and returns a DataFrame. Jobs that publish layers write them under a fresh
run folder of the shared lake root and return what they read back from
storage, so the result reflects what was really committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.dates import epoch_ms_to_date, epoch_ms_to_text, format_dmy_date
from bondlake.functions.numbers import format_decimal_comma
from bondlake.operators import gold as gold_ops
from bondlake.operators import quality
from bondlake.operators.refine import (
    drop_invalid,
    is_valid,
    latest_per_key,
    refine_to_silver,
    version_as_of,
    with_family,
)
from bondlake.schemas import (
    FAMILIES,
    GOLD_MEASURES,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
    SILVER_SCHEMA,
    TOPIC_OF_FAMILY,
)
from bondlake.session import run_folder
from bondlake.sources import contents, versions
from bondlake.sources.lake_files import count_datasets, layer_path, overwrite_parquet, read_parquet
from bondlake.sources.tables import read_table

BRONZE_COLUMNS = ["topic", "record_offset"] + RECORD_COLUMNS
SILVER_FILE_SCHEMA = SILVER_SCHEMA[1:]
NAME_PREFIXES = {"n_prefix_ipca": "Título IPCA", "n_prefix_prefixado": "Título Prefixado"}


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_quotes").select(*BRONZE_COLUMNS)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver of both families, computed without writing."""
    return refine_to_silver(bronze(spark, root))



def family_gold(bronze_df: DataFrame, family: str) -> DataFrame:
    """One family's Gold (without `family`), reading only that family's topic from Bronze.

    The topic filter is a plain column predicate, so it reaches the Parquet
    scan as a pushed filter and each family's branch processes only its rows.
    """
    rows = bronze_df.filter(F.col("topic") == TOPIC_OF_FAMILY[family])
    return gold_ops.summarize(refine_to_silver(rows).drop("family"), by=("Tipo",))


# --- writing layers -------------------------------------------------------------------------


def write_family_silver(
    topic_rows: DataFrame, path: str, write: Callable[[DataFrame, str], None] = overwrite_parquet
) -> dict[str, int]:
    """Refine one family's Bronze rows into its Silver; returns the funnel.

    The final count is observed on the rows written. Raw and invalid rows are
    counted by a query of their own over the two columns that decide validity:
    counts observed before a shuffle would rise when a lost executor's tasks run again.
    """
    written = Observation()
    write(refine_to_silver(topic_rows).drop("family").observe(written, F.count(F.lit(1)).alias("final")), path)
    raw, invalid = topic_rows.agg(F.count(F.lit(1)), F.count_if(~is_valid())).first()
    final = written.get["final"]
    return {"raw": raw, "invalid": invalid, "final": final, "removed": raw - invalid - final}


def write_silver(
    spark: SparkSession, bronze_df: DataFrame, lake: str, write: Callable[[DataFrame, str], None] = overwrite_parquet
) -> dict[str, dict[str, int]]:
    """Refine and replace each family's Silver, each reading only its own topic; returns the funnels."""
    return {
        family: write_family_silver(
            bronze_df.filter(F.col("topic") == TOPIC_OF_FAMILY[family]), layer_path(lake, family, "silver"), write
        )
        for family in FAMILIES
    }


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    frames = [
        read_parquet(spark, layer_path(lake, f, "silver"), SILVER_FILE_SCHEMA).select(
            F.lit(f).alias("family"), *RECORD_COLUMNS
        )
        for f in FAMILIES
    ]
    return gold_ops.union_by_name(frames)


def write_gold(spark: SparkSession, lake: str, write: Callable[[DataFrame, str], None] = overwrite_parquet) -> None:
    """Summarise each family's Silver, read from storage, into its Gold folder."""
    for family in FAMILIES:
        silver_df = read_parquet(spark, layer_path(lake, family, "silver"), SILVER_FILE_SCHEMA)
        write(gold_ops.summarize(silver_df, by=("Tipo",)), layer_path(lake, family, "gold"))


def read_gold(spark: SparkSession, lake: str, with_family_column: bool = True) -> DataFrame:
    frames = []
    for f in FAMILIES:
        df = spark.read.parquet(layer_path(lake, f, "gold")).select("Tipo", *GOLD_MEASURES)
        frames.append(df.select(F.lit(f).alias("family"), "*") if with_family_column else df)
    return gold_ops.union_by_name(frames)


def _datasets(lake: str) -> list[tuple[str, str]]:
    return [(f"{f}/{layer}", layer_path(lake, f, layer)) for layer in ("silver", "gold") for f in FAMILIES]


# --- registered jobs -----------------------------------------------------------------------------


def silver_refine_job(spark: SparkSession, root: str) -> DataFrame:
    """Refine Bronze into Silver per family, overwrite the Silver folders, return them read back."""
    lake = run_folder(spark, "silver_refine")
    for family, counts in write_silver(spark, bronze(spark, root), lake).items():
        print(f"[funnel] {family}: {counts}")
    return read_silver(spark, lake)


def gold_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver, then Gold per family from Silver's files; return Gold read back."""
    lake = run_folder(spark, "gold_summary")
    write_silver(spark, bronze(spark, root), lake)
    write_gold(spark, lake)
    return read_gold(spark, lake)


def gold_ranking_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank every bond of both families by mean buy price, in SQL over the unioned Gold view.

    No layer is written: Catalyst plans Silver and Gold as two shuffles (business
    key, then bond name), and the few Gold rows are checkpointed for the ranking.
    """
    source = bronze(spark, root)
    gold = gold_ops.union_by_name([family_gold(source, f) for f in FAMILIES])
    return gold_ops.rank_by_mean_price(
        spark,
        gold,
        columns=("Tipo", "Total_Registros", "Media_PUCompraManha", "Media_TaxaCompra"),
    )


def bronze_silver_gold_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver and Gold per family, then rank the unioned Gold read back from storage."""
    lake = run_folder(spark, "bronze_silver_gold_ranking")
    write_silver(spark, bronze(spark, root), lake)
    write_gold(spark, lake)
    return gold_ops.rank_by_mean_price(spark, read_gold(spark, lake, with_family_column=False))


def refine_with_readback_job(spark: SparkSession, root: str) -> DataFrame:
    """Local refine job: write Silver and Gold once, report the funnel, re-read every dataset.

    The funnel, the five earliest quotes and the four-column ranking are
    reported on the driver's log; the returned rows are the read-back counts.
    """
    lake = run_folder(spark, "refine_with_readback")
    report = write_silver(spark, bronze(spark, root), lake)
    write_gold(spark, lake)
    for family, counts in report.items():
        print(f"[funnel] {family}: {counts}")
    earliest_quotes(read_silver(spark, lake)).show(truncate=False)
    gold_ops.rank_by_mean_price(
        spark,
        read_gold(spark, lake, with_family_column=False),
        columns=("Tipo", "Total_Registros", "Media_PUCompraManha", "Media_TaxaCompra"),
    ).orderBy("rank").show(truncate=False)
    return count_datasets(spark, _datasets(lake))


def parquet_verify_job(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver and Gold per family, then count every dataset read back from its path.

    The rows read back must also have the checksum of the rows written; other rows end the job with an error.
    """
    lake = run_folder(spark, "parquet_verify")
    write_silver(spark, bronze(spark, root), lake, contents.write_recorded)
    write_gold(spark, lake, contents.write_recorded)
    damaged = F.raise_error(F.concat(F.lit("changed since it was written: "), "dataset")).cast("bigint")
    found = contents.check_contents(spark, dict(_datasets(lake)))
    return found.select("dataset", F.when(F.col("intact"), F.col("n_rows")).otherwise(damaged).alias("n_rows"))


def parquet_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish each family's Silver twice at one path; the read-back holds each row once."""
    lake = run_folder(spark, "parquet_sink")
    source = bronze(spark, root)
    for _ in range(2):
        write_silver(spark, source, lake, versions.publish)
    return gold_ops.union_by_name(
        [
            versions.read_current(spark, layer_path(lake, f, "silver")).select(F.lit(f).alias("family"), *RECORD_COLUMNS)
            for f in FAMILIES
        ]
    )


def union_families_job(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the two families' Gold tables, matched by column name."""
    source = bronze(spark, root)
    ipca = family_gold(source, "ipca").select("Tipo", *GOLD_MEASURES)
    # The second input deliberately lists its columns in another order.
    pre = family_gold(source, "pre").select(*reversed(GOLD_MEASURES), "Tipo")
    return gold_ops.union_by_name([ipca, pre])


def quality_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.funnel(bronze(spark, root))


def quality_funnel_by_tipo_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.funnel(bronze(spark, root), by=("family", "Tipo"))


def family_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.family_counts(bronze(spark, root), NAME_PREFIXES)


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per family and business key over all rows, valid or not."""
    rows = with_family(bronze(spark, root)).select("family", *RECORD_COLUMNS)
    return latest_per_key(rows)


def drop_invalid_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_invalid(bronze(spark, root))


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per (topic, record_offset); repeated deliveries are full copies."""
    return bronze(spark, root).dropDuplicates(["topic", "record_offset"])


def decode_epoch_ms_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(spark, root).select(
        "topic",
        "record_offset",
        epoch_ms_to_date(F.col("Data_Vencimento")).alias("Data_Vencimento"),
        epoch_ms_to_date(F.col("Data_Base")).alias("Data_Base"),
        epoch_ms_to_text(F.col("dt_update")).alias("dt_update"),
    )


def format_decimal_comma_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(spark, root).select(
        "topic", "record_offset", *[format_decimal_comma(F.col(c)).alias(c) for c in PRICE_COLUMNS]
    )


def format_dmy_date_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(spark, root).select(
        "topic",
        "record_offset",
        *[format_dmy_date(epoch_ms_to_date(F.col(c))).alias(c) for c in ("Data_Vencimento", "Data_Base")],
    )


def earliest_quotes(silver_df: DataFrame, n: int = 5) -> DataFrame:
    """First n Silver rows per family by quote date, bond, maturity, then the other columns."""
    order = ["Data_Base", "Tipo", "Data_Vencimento"] + PRICE_COLUMNS + ["dt_update"]
    head = quality.ordered_head(silver_df, [F.col(c).asc_nulls_first() for c in order], n)
    return head.select("family", F.col("position").cast("int").alias("position"), *RECORD_COLUMNS)


def earliest_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    return earliest_quotes(silver(spark, root))


def preview_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few rows of Bronze, any of them, with the table's declared columns and types."""
    return bronze(spark, root).limit(n)


def key_version_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_version_audit(bronze(spark, root))


def late_version_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_versions(bronze(spark, root))


def series_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.series_coverage(silver(spark, root))


def unlisted_quote_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unlisted_series(silver(spark, root), read_table(spark, root, "instruments"))


def silver_as_of_job(spark: SparkSession, root: str, as_of_ms: int = 1735689600000) -> DataFrame:
    """Silver as it stood at a past version time (default 2025-01-01 00:00 UTC)."""
    return refine_to_silver(version_as_of(bronze(spark, root), as_of_ms))
