"""Quote CSV exports held as raw line bytes: decode, check, split, parse and quarantine.

The export dialect: header row, ';' separator, decimal comma, day/month/year
dates, ISO-8859-1 or UTF-8 bytes. Each file's lines arrive as rows of
(file_name, line_no, line bytes), so every step is a column expression over a
distributed table; the only joins are with the per-file table (one row per
file, a small side that AQE may broadcast once its size is measured).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.dates import instant_to_ntz, is_bad_dmy_date, parse_dmy_date
from bondlake.functions.numbers import is_bad_decimal_comma, parse_decimal_comma
from bondlake.functions.text import decode_line
from bondlake.schemas import (
    CSV_DATE_TEXT_COLUMNS,
    CSV_HEADER_LINE,
    CSV_NUMBER_TEXT_COLUMNS,
    CSV_SEPARATOR,
    CSV_TEXT_COLUMNS,
    CSV_TO_TABLE,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
)

FIELD_COUNT = len(CSV_TEXT_COLUMNS)


def decode_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """(file_name, line_no, text): each line decoded, trailing carriage return removed.

    With `files`, a file's declared encoding is used and detection only when it
    is null; without, every line is detected (UTF-8 when valid, else ISO-8859-1).
    """
    if files is None:
        return lines.select("file_name", "line_no", decode_line(F.col("line")).alias("text"))
    declared = files.select("file_name", "declared_encoding")
    return lines.join(declared, "file_name", "left").select(
        "file_name", "line_no", decode_line(F.col("line"), F.col("declared_encoding")).alias("text")
    )


def file_headers(decoded: DataFrame) -> DataFrame:
    """(file_name, header_ok): whether line 1 is exactly the expected header."""
    return decoded.filter(F.col("line_no") == 1).select(
        "file_name", (F.col("text") == F.lit(CSV_HEADER_LINE)).alias("header_ok")
    )


def data_lines(decoded: DataFrame) -> DataFrame:
    """Data lines (line_no above 1) with their file's header check and split fields."""
    headers = file_headers(decoded)
    return (
        decoded.filter(F.col("line_no") > 1)
        .join(headers, "file_name", "left")
        .withColumn("header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))
        .withColumn("fields", F.split(F.col("text"), CSV_SEPARATOR, -1))
    )


def _field(i: int) -> Column:
    value = F.get(F.col("fields"), i)
    return F.when(value != "", value)


def scan(lines: DataFrame) -> DataFrame:
    """Text columns of non-blank data lines of files with a valid header.

    Fields are kept exactly as written; an empty or missing field is null and
    fields past the eighth are dropped.
    """
    return lines.filter(F.col("header_ok") & (F.col("text") != "")).select(
        "file_name", "line_no", *[_field(i).alias(name) for i, name in enumerate(CSV_TEXT_COLUMNS)]
    )


def rejection_reason(lines: DataFrame) -> Column:
    """First reason a data line cannot load, or null when it loads."""
    n_fields = F.size(F.col("fields"))
    bad_date = F.lit(False)
    for i, name in enumerate(CSV_TEXT_COLUMNS):
        if name in CSV_DATE_TEXT_COLUMNS:
            bad_date = bad_date | is_bad_dmy_date(F.get(F.col("fields"), i))
    bad_number = F.lit(False)
    for i, name in enumerate(CSV_TEXT_COLUMNS):
        if name in CSV_NUMBER_TEXT_COLUMNS:
            bad_number = bad_number | is_bad_decimal_comma(F.get(F.col("fields"), i))
    return (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.col("text") == "", "blank")
        .when(n_fields != FIELD_COUNT, "field_count")
        .when(bad_date, "bad_date")
        .when(bad_number, "bad_number")
    )


def with_reason(lines: DataFrame) -> DataFrame:
    """Add each line's rejection reason, unless an earlier step already staged it."""
    if "reason" in lines.columns:
        return lines
    return lines.withColumn("reason", rejection_reason(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot load, with the first failing reason and their decoded text."""
    return with_reason(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text")


def loadable(lines: DataFrame) -> DataFrame:
    """Data lines that load: valid header, eight fields, real dates and well-formed numbers."""
    return with_reason(lines).filter(F.col("reason").isNull())


def typed_quotes(lines: DataFrame) -> DataFrame:
    """Loadable lines as typed quote columns (without dt_update).

    Numbers become doubles, dates TIMESTAMP_NTZ at midnight, an empty Tipo null;
    Tipo is otherwise kept exactly as decoded.
    """
    text = {name: F.get(F.col("fields"), i) for i, name in enumerate(CSV_TEXT_COLUMNS)}
    typed = {}
    for name, column in CSV_TO_TABLE.items():
        source = text[name.replace(" ", "_")]
        if column in PRICE_COLUMNS:
            typed[column] = parse_decimal_comma(source)
        elif column in ("Data_Vencimento", "Data_Base"):
            typed[column] = parse_dmy_date(source).cast("timestamp_ntz")
        else:
            typed[column] = F.when(source != "", source)
    return loadable(lines).select("file_name", "line_no", *[typed[c].alias(c) for c in RECORD_COLUMNS if c in typed])


def stamp_loads(quotes: DataFrame, files: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Give every row of a file one version stamp: its load time, by default received_at as UTC wall time."""
    stamp = instant_to_ntz(F.col("received_at")) if load_time is None else load_time
    stamps = files.select("file_name", stamp.alias("dt_update"))
    return quotes.join(stamps, "file_name", "left")


def parse_numbers(scanned: DataFrame) -> DataFrame:
    """The five number fields parsed, with n_bad counting malformed ones."""
    parsed = [parse_decimal_comma(F.col(t)).alias(c) for t, c in zip(CSV_NUMBER_TEXT_COLUMNS, PRICE_COLUMNS)]
    n_bad = sum((is_bad_decimal_comma(F.col(t)).cast("int") for t in CSV_NUMBER_TEXT_COLUMNS), F.lit(0))
    return scanned.select("file_name", "line_no", *parsed, n_bad.cast("int").alias("n_bad"))


def parse_dates(scanned: DataFrame) -> DataFrame:
    """The two date fields parsed, with n_bad counting fields that are not real d/M/yyyy days."""
    parsed = [parse_dmy_date(F.col(t)).alias(t) for t in CSV_DATE_TEXT_COLUMNS]
    n_bad = sum((is_bad_dmy_date(F.col(t)).cast("int") for t in CSV_DATE_TEXT_COLUMNS), F.lit(0))
    return scanned.select("file_name", "line_no", *parsed, n_bad.cast("int").alias("n_bad"))
