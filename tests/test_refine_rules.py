"""Refine and summary rules on hand-made Bronze rows (validity, versions, ties, nulls, NaN)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from bondlake.operators import quality
from bondlake.operators.refine import refine_to_silver
from bondlake.schemas import BRONZE_RECORD_SCHEMA

IPCA = "postgres-cotacoes_ipca"
DAY = 86_400_000


def bronze(spark, rows):
    schema = "topic string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_RECORD_SCHEMA)
    return spark.createDataFrame(rows, schema)


# Builds a made-up Bronze record for the test; days are counted from 1970-01-01.
def row(tipo="A", base=DAY * 20000, version=1, buy=10.0, sell=9.0, rate=6.0, maturity=DAY * 21000, base_pu=9.5):
    return (IPCA, rate, rate, buy, sell, base_pu, maturity, base, tipo, version)


def test_newer_invalid_row_never_hides_older_valid(spark):
    out = refine_to_silver(bronze(spark, [row(version=1, buy=10.0), row(version=2, buy=None)])).collect()
    assert len(out) == 1 and out[0]["PUCompraManha"] == 10.0


def test_nan_zero_and_negative_prices_are_valid(spark):
    rows = [row(tipo="n", buy=float("nan")), row(tipo="z", buy=0.0), row(tipo="m", buy=-1.0)]
    assert refine_to_silver(bronze(spark, rows)).count() == 3


def test_ties_break_on_prices_under_any_partitioning(spark):
    rows = [row(version=5, buy=10.0), row(version=5, buy=12.0), row(version=5, buy=11.0), row(version=None, buy=99.0)]
    winners = set()
    for n in (1, 3, 7):
        df = bronze(spark, rows).repartition(n)
        winners.add(refine_to_silver(df).first()["PUCompraManha"])
    assert winners == {12.0}


def test_nan_price_wins_ties(spark):
    rows = [row(version=5, buy=10.0), row(version=5, buy=float("nan"))]
    assert math.isnan(refine_to_silver(bronze(spark, rows)).first()["PUCompraManha"])


def test_null_keys_form_one_group_and_instants_stay_apart(spark):
    rows = [
        row(tipo=None, base=None, maturity=None, version=1),
        row(tipo=None, base=None, maturity=None, version=2),
        row(base=DAY * 20000, version=1),
        row(base=DAY * 20000 + 36_000_000, version=1),
        row(base=DAY * 20000, version=2),
        row(base=DAY * 20000, version=1 + 1),
    ]
    out = refine_to_silver(bronze(spark, rows))
    assert out.count() == 3
    assert out.filter(F.col("Tipo").isNull()).first()["dt_update"] == "1970-01-01 00:00:00"


def test_versions_one_millisecond_apart(spark):
    rows = [row(version=1000, buy=1.0), row(version=1001, buy=2.0)]
    assert refine_to_silver(bronze(spark, rows)).first()["PUCompraManha"] == 2.0


def test_funnel_adds_up(spark):
    rows = [row(version=1), row(version=1), row(version=2, buy=20.0), row(buy=None, version=3), row(tipo="B")]
    f = quality.funnel(bronze(spark, rows)).first()
    assert (f["raw"], f["invalid"], f["removed"], f["final"]) == (5, 1, 2, 2)


def test_price_outliers_against_python(spark, small):
    import statistics

    from bondlake.plans import refine_jobs, report_jobs

    silver = refine_jobs.silver(spark, small)
    got = {(r["family"], r["Tipo"], r["Data_Vencimento"], r["Data_Base"], r["PUCompraManha"]): r["median_neighbours"]
           for r in report_jobs.price_outliers(silver).collect()}
    series = {}
    for r in silver.collect():
        p = r["PUCompraManha"]
        if p is None or math.isnan(p):
            continue
        series.setdefault((r["family"], r["Tipo"], r["Data_Vencimento"]), []).append(r)
    expected = {}
    for key, rows in series.items():
        rows.sort(key=lambda r: (r["Data_Base"] is not None, r["Data_Base"], r["dt_update"] is not None, r["dt_update"], r["PUCompraManha"]))
        for i, r in enumerate(rows):
            around = [x["PUCompraManha"] for x in rows[max(0, i - 5):i] + rows[i + 1:i + 6]]
            if not around:
                continue
            m = statistics.median(around)
            if m != 0 and abs((r["PUCompraManha"] - m) / abs(m)) > 0.2:
                expected[(*key, r["Data_Base"], r["PUCompraManha"])] = m
    assert got.keys() == expected.keys()
    for k, m in expected.items():
        assert abs(got[k] - m) < 1e-9


def test_quote_gaps_against_python(spark, small):
    from bondlake.plans import refine_jobs, report_jobs

    silver = refine_jobs.silver(spark, small)
    got = sorted(tuple(r) for r in report_jobs.quote_gaps(silver).collect())
    series = {}
    for r in silver.collect():
        if r["Data_Base"] is not None:
            series.setdefault((r["family"], r["Tipo"], r["Data_Vencimento"]), set()).add(r["Data_Base"])
    expected = []
    for key, dates in series.items():
        ordered = sorted(dates)
        for a, b in zip(ordered, ordered[1:]):
            d = a + dt.timedelta(days=1)
            while d < b:
                if d.weekday() < 5:
                    expected.append((*key, a, b, d))
                d += dt.timedelta(days=1)
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_late_records_are_found_across_chunks_of_offsets(spark):
    """Versions by offset, made up for this test; the record at offset 9 landed twice."""
    versions = {0: 50, 1: 40, 5: None, 9: 45, 12: 60, 13: 60, 30: 55}
    rows = [("t", k, "A", 1, None, v) for k, v in [*versions.items(), (9, 45)]] + [("u", 31, "A", 1, None, 1)]
    bronze = spark.createDataFrame(rows, "topic string, record_offset long, Tipo string, Data_Vencimento long, Data_Base long, dt_update long")
    for chunk in (1, 4, 10, 100):
        late = quality.late_versions(bronze, chunk).select("record_offset", "dt_update", "newer_dt_update").collect()
        assert sorted(map(tuple, late)) == [(1, 40, 50), (9, 45, 50), (30, 55, 60)]
