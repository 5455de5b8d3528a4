"""Jobs on bond series over time, on the catalogue, and between source and lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlake.operators import series
from bondlake.plans.landing_jobs import source_as_records, source_rows
from bondlake.plans.refine_jobs import bronze, silver
from bondlake.session import run_folder
from bondlake.sources.tables import read_table


def monthly_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly prices and returns of every Silver series."""
    return series.monthly_returns(silver(spark, root))


def silver_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every Silver quote with the time span in which it was current."""
    return series.version_history(bronze(spark, root))


def breakeven_inflation_job(spark: SparkSession, root: str) -> DataFrame:
    """The inflation expected per quote day and maturity, from fixed-rate against linked bonds."""
    return series.breakeven_inflation(silver(spark, root))


def instrument_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """One current quote per catalogued bond and day; quotes that match no bond are written aside."""
    linked, unmatched = series.link_to_catalogue(bronze(spark, root), read_table(spark, root, "instruments"))
    folder = run_folder(spark, "instrument_quotes")
    unmatched.write.parquet(f"{folder}/unmatched")
    print(f"[catalogue] quotes without a bond are in {folder}/unmatched")
    return linked


def source_lake_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that are lost, deleted, outdated or silently changed between source tables and lake."""
    return series.reconcile(source_as_records(source_rows(spark, root)), bronze(spark, root))
