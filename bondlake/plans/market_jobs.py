"""Jobs on market prices and rates, all from the latest valid version of each quote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bondlake.operators import market
from bondlake.plans.refine_jobs import silver


def yield_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Market rates for standard terms on each quote day, for fixed-rate and linked bonds."""
    return market.yield_curve(silver(spark, root))


def quote_board_job(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Running bonds with their latest rate and price, and the change since earlier quotes."""
    return market.quote_board(silver(spark, root), day)


def holding_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """How selling a bond before maturity would have paid off, by holding period."""
    return market.holding_returns(silver(spark, root))


def bond_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily price indexes of all fixed-rate and of all inflation-linked bonds."""
    return market.bond_index(silver(spark, root))
