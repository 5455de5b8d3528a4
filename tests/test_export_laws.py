"""CSV exports parse back to their source values; the end-to-end flow equals its layers computed directly."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from bondlake.plans import csv_jobs
from bondlake.plans.refine_jobs import family_gold
from bondlake.schemas import CSV_SEPARATOR, PRICE_COLUMNS


def text_of(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return ""
    from decimal import ROUND_HALF_UP, Decimal

    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)).replace(".", ",").replace("-0,00", "0,00")


def day_text(ts):
    return "" if ts is None else ts.strftime("%d/%m/%Y")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_sink_lines(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = pq.read_table(os.path.join(root, "source_quotes.parquet")).to_pylist()
    expected = sorted(
        (
            r["source_table"],
            CSV_SEPARATOR.join(
                [(r["Tipo"] or "").encode("latin-1", errors="replace").decode("latin-1"), day_text(r["Data_Vencimento"]), day_text(r["Data_Base"])]
                + [text_of(r[c]) for c in PRICE_COLUMNS]
            ),
        )
        for r in rows
    )
    got = sorted(tuple(r) for r in csv_jobs.csv_sink_job(spark, root).collect())
    assert got == expected


def test_synthetic_export_lines(spark, small):
    out = csv_jobs.synthetic_quote_export_job(spark, small)
    inst = {r["instrument_id"]: r for r in pq.read_table(os.path.join(small, "instruments.parquet")).to_pylist()}
    priced = [i for i in inst.values() if i["TaxaReferencia"] is not None]
    assert out.count() == 60 * len(priced)
    for r in out.limit(200).collect():
        i = inst[r["instrument_id"]]
        fields = r["line"].split(CSV_SEPARATOR)
        assert fields[0] == i["Tipo"] and fields[1] == i["Data_Vencimento"].strftime("%d/%m/%Y")
        assert fields[3] == fields[4] == text_of(i["TaxaReferencia"])
        assert fields[5] == fields[6] == fields[7]
        assert r["Data_Base"].weekday() < 5 and r["Data_Base"] <= dt.date(2026, 6, 10)
