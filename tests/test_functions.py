"""Column functions on hand-made rows, including odd inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from bondlake.functions import dates, numbers, text
from bondlake.operators import topics


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_parse_decimal_comma(spark):
    values = [" 6,12 ", "-0,05", "", "nan", "NaN", "1.234,56", None, "7", ",5", "5,", "+1,0", "1,2,3", "abc"]
    df = one_column(spark, values, "string")
    rows = df.select(numbers.parse_decimal_comma(F.col("x")), numbers.is_bad_decimal_comma(F.col("x"))).collect()
    got = [(r[0], r[1]) for r in rows]
    assert got == [
        (6.12, False), (-0.05, False), (None, False), (None, False), (None, False), (None, True),
        (None, False), (7.0, False), (0.5, False), (5.0, False), (1.0, False), (None, True), (None, True),
    ]


def test_parse_dmy_date(spark):
    values = ["1/2/2026", "31/02/2026", "05/01/2015", " 5/1/2015 ", "2026-01-01", "", None, "29/02/2024", "1/13/2026"]
    rows = one_column(spark, values, "string").select(dates.parse_dmy_date(F.col("x"))).collect()
    assert [r[0] for r in rows] == [
        dt.date(2026, 2, 1), None, dt.date(2015, 1, 5), dt.date(2015, 1, 5), None, None, None, dt.date(2024, 2, 29), None,
    ]


def test_format_decimal_comma(spark):
    values = [1234.5, -0.05, -0.001, float("nan"), None, 1.005, 0.0, 991.38]
    rows = one_column(spark, values, "double").select(numbers.format_decimal_comma(F.col("x"))).collect()
    assert [r[0] for r in rows] == ["1234,50", "-0,05", "0,00", None, None, "1,01", "0,00", "991,38"]


def test_epoch_conversions_ignore_session_zone(spark):
    # 2017-10-15 00:25:23 UTC falls in a daylight-saving gap of the session zone.
    ms = [1508027123000, -1, -86400001, None, 0]
    df = one_column(spark, ms, "bigint")
    rows = df.select(dates.epoch_ms_to_date(F.col("x")), dates.epoch_ms_to_text(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2017, 10, 15), "2017-10-15 00:25:23"),
        (dt.date(1969, 12, 31), "1969-12-31 23:59:59"),
        (dt.date(1969, 12, 30), "1969-12-30 23:59:59"),
        (None, None),
        (dt.date(1970, 1, 1), "1970-01-01 00:00:00"),
    ]
    back = df.select(dates.ntz_to_epoch_ms(dates.epoch_ms_to_ntz(F.col("x")))).collect()
    assert [r[0] for r in back] == ms


def test_date_round_trip(spark):
    df = one_column(spark, [dt.date(2015, 1, 5), dt.date(1969, 7, 20), None], "date")
    out = df.select(
        dates.date_to_epoch_ms(F.col("x")).alias("ms"),
        dates.format_dmy_date(F.col("x")).alias("txt"),
    ).select("ms", dates.epoch_ms_to_date(F.col("ms")).alias("back"), "txt", dates.parse_dmy_date(F.col("txt")).alias("p"))
    rows = out.collect()
    assert rows[0]["ms"] == 1420416000000 and rows[0]["txt"] == "05/01/2015" and rows[0]["p"] == dt.date(2015, 1, 5)
    assert rows[1]["back"] == dt.date(1969, 7, 20) and rows[1]["ms"] % 86400000 == 0
    assert rows[2]["ms"] is None and rows[2]["txt"] is None


def test_exact_mean(spark):
    groups = [
        ("a", 1.00), ("a", 1.01),
        ("b", 1.00), ("b", float("nan")),
        ("c", None),
        ("d", 0.005), ("d", 0.005),
        ("e", -0.005),
        ("f", 2.675), ("f", 2.675), ("f", 2.675),
        ("g", 1e21), ("g", 10.0),
        ("h", float("inf")), ("h", 1.0),
    ]
    df = spark.createDataFrame(groups, "g string, x double")
    out = {r["g"]: r["m"] for r in df.groupBy("g").agg(numbers.exact_mean("x", 2).alias("m")).collect()}
    assert out["a"] == 1.01
    assert math.isnan(out["b"])
    assert out["c"] is None
    assert out["d"] == 0.01
    assert out["e"] == -0.01
    assert out["f"] == 2.68
    assert out["g"] == 5e20
    assert out["h"] == float("inf")


def test_large_numbers_keep_their_text(spark):
    rows = one_column(spark, [1e21, 1e37, -1e37, float("inf")], "double").select(numbers.format_decimal_comma(F.col("x"))).collect()
    assert [r[0] for r in rows] == ["1" + "0" * 21 + ",00", "1" + "0" * 37 + ",00", "-1" + "0" * 37 + ",00", "Infinity"]


def test_only_single_json_objects_are_objects(spark):
    # Made-up message values; all but the first two hold more or less than one object.
    good = ['{"a": 1}', ' {"a": {"b": 2}} ']
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "", '{"a":', '{"a":1,"a":2}', None]
    rows = topics.with_variant(spark.createDataFrame([(v,) for v in good + bad], "msg_value string")).collect()
    assert [r.is_object for r in rows] == [True] * len(good) + [False] * len(bad)


def test_decode_line(spark):
    # Made-up lines: the same name in both encodings, with a byte-order mark and a carriage return.
    raw = [
        bytearray("Título;x".encode("latin-1")),
        bytearray("Título;x".encode("utf-8")),
        bytearray(b"\xef\xbb\xbf" + "Título;x".encode("utf-8")),
        bytearray(b"plain;x\r"),
        bytearray(b"two;x\r\r"),
    ]
    df = spark.createDataFrame([(r,) for r in raw], "line binary")
    rows = df.select(text.decode_line(F.col("line")), text.is_ascii(F.col("line"))).collect()
    assert [r[0] for r in rows] == ["Título;x", "Título;x", "Título;x", "plain;x", "two;x\r"]
    assert [r[1] for r in rows] == [False, False, False, True, True]
