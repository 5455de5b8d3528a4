"""Column expressions for the lake's dates and version stamps.

Every conversion here is independent of the session time zone: epoch values
are read as UTC through zone-free arithmetic on DATE and TIMESTAMP_NTZ, so a
cluster configured for any zone computes the same dates and texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Day/month/year with one or two digits for day and month and four for the year.
_DMY_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_dmy_date(text: Column) -> Column:
    """Parse 'd/M/yyyy' text (padded or not, blanks trimmed) into a DATE.

    Text of another shape and impossible calendar days such as '31/02/2026'
    give null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_DMY_SHAPE), F.try_to_date(trimmed, "d/M/yyyy"))


def is_bad_dmy_date(text: Column) -> Column:
    """True when the text does not parse as a d/M/yyyy calendar day (null included)."""
    return parse_dmy_date(text).isNull()


def date_to_epoch_ms(date: Column) -> Column:
    """Epoch milliseconds of UTC midnight of a DATE, as a 64-bit integer."""
    return F.unix_date(date).cast("long") * F.lit(MS_PER_DAY)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date containing an epoch millisecond (pre-1970 values floor)."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def epoch_ms_to_ntz(ms: Column) -> Column:
    """UTC wall time of an epoch millisecond, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def epoch_ms_to_text(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of the UTC instant, fractions of a second floored.

    The whole seconds are added to the zone-free epoch and cast to text;
    `date_format` is avoided because it formats through the session zone.
    """
    seconds = F.floor(ms / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ)).cast("string")


def ntz_to_epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, sub-millisecond digits floored.

    Built from the timestamp's own fields, so no session zone is involved.
    """
    day_ms = F.unix_date(ts.cast("date")).cast("long") * F.lit(MS_PER_DAY)
    clock_ms = (
        F.hour(ts).cast("long") * 3_600_000
        + F.minute(ts).cast("long") * 60_000
        + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000).cast("long")
    )
    return day_ms + clock_ms


def instant_to_ntz(ts: Column) -> Column:
    """UTC wall time of a TIMESTAMP (an instant), as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))



def format_dmy_date(date: Column) -> Column:
    """Zero-padded dd/MM/yyyy text of a DATE."""
    text = F.concat_ws(
        "/",
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.year(date).cast("string"), 4, "0"),
    )
    return F.when(date.isNotNull(), text)


def derive_update_time(quote_date: Column, base_ms: int, anchor: str) -> Column:
    """Reproducible version stamp: base instant plus whole days from `anchor` to the date."""
    days = F.datediff(quote_date, F.to_date(F.lit(anchor))).cast("long")
    return F.lit(base_ms).cast("long") + days * F.lit(MS_PER_DAY)


def is_weekday(date: Column) -> Column:
    """Monday to Friday (weekday() counts Monday as 0)."""
    return F.weekday(date) < 5


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive Python datetime, built from its text so no zone applies."""
    return F.lit(None).cast("timestamp_ntz") if value is None else F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
