"""Market jobs against their reference SQL, on normal and odd tables, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bondlake.operators import market
from bondlake.plans import market_jobs
from bondlake.plans.reference_sql import reference_sql
from helpers import assert_matches_reference, duck_rows

CASES = {
    "yield_curve": market_jobs.yield_curve_job,
    "quote_board": market_jobs.quote_board_job,
    "holding_returns": market_jobs.holding_returns_job,
}
DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, tables):
    root = os.path.join(data_dir, tables)
    assert_matches_reference(CASES[name](spark, root), root, name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_matches_reference(spark, data_dir, tables):
    """Levels are chained products of sums, so the last digits depend on the order of adding."""
    root = os.path.join(data_dir, tables)
    _, expected = duck_rows(root, reference_sql("bond_index"))
    got = [tuple(r) for r in market_jobs.bond_index_job(spark, root).collect()]
    assert len(got) == len(expected) > 0
    for a, b in zip(sorted(got), sorted(expected)):
        assert (a[0], a[1], a[3]) == (b[0], b[1], b[3]) and a[2] == pytest.approx(b[2], rel=1e-10)


def silver(spark, rows):
    """Fixed-rate quotes from (name, maturity in days, day, rate, buy price, sale price); made up for the tests."""
    on = lambda days: DAY + dt.timedelta(days)
    schema = "family string, Tipo string, Data_Vencimento date, Data_Base date, CompraManha double, PUCompraManha double, PUVendaManha double"
    return spark.createDataFrame([("pre", f"Prefixado {n}", on(m), on(d), r, b, s) for n, m, d, r, b, s in rows], schema)


def test_index_moves_only_by_series_present_on_both_days(spark):
    rows = [("a", 900, 0, 1.0, 100.0, 99.0), ("a", 900, 2, 1.0, 110.0, 99.0), ("b", 900, 1, 1.0, 500.0, 99.0), ("b", 900, 2, 1.0, 500.0, 99.0), ("b", 900, 3, 1.0, 550.0, 99.0)]
    got = [(r["level"], r["n_series"]) for r in market.bond_index(silver(spark, rows)).orderBy("Data_Base").collect()]
    assert [n for _, n in got] == [0, 1, 2, 1]
    assert [x for x, _ in got] == pytest.approx([100, 100, 100 * 610 / 600, 110 * 610 / 600])


def test_curve_ends_at_the_outer_maturities(spark):
    rows = [("a", 365, 0, 10.0, 1.0, 1.0), ("b", 1095, 0, 12.0, 1.0, 1.0)]
    got = {r["term_years"]: r["rate"] for r in market.yield_curve(silver(spark, rows)).collect()}
    assert got == pytest.approx({1: 10.0, 2: 11.0, 3: 12.0})


def test_board_of_a_past_day_ignores_later_quotes(spark):
    rows = [("a", 900, 0, 1.0, 100.0, 99.0), ("a", 900, 40, 2.0, 120.0, 99.0), ("a", 900, 41, 3.0, 60.0, 99.0), ("b", 30, 0, 1.0, 5.0, 5.0)]
    (row,) = market.quote_board(silver(spark, rows), DAY + dt.timedelta(40)).collect()
    assert (row["rate"], row["price"], row["change_365d_pct"]) == (2.0, 120.0, None)
    assert row["change_prev_pct"] == pytest.approx(20) and row["change_30d_pct"] == pytest.approx(20)
