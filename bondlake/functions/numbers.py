"""Column expressions for numbers written with a decimal comma, and exact rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, at most one decimal point with digits on at least one side.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_EDGE_BLANKS = r"^\s+|\s+\z"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def _is_missing_number(trimmed: Column) -> Column:
    return trimmed.isNull() | (trimmed == "") | (F.lower(trimmed) == "nan")


def is_bad_decimal_comma(text: Column) -> Column:
    """True when the text is neither empty/'nan' nor a plain decimal-comma number."""
    trimmed = strip_blanks(text)
    normalised = F.translate(trimmed, ",", ".")
    return F.when(_is_missing_number(trimmed), F.lit(False)).otherwise(
        ~normalised.rlike(_PLAIN_NUMBER)
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse text such as ' 6,12 ' or '-0,05' into a double.

    Empty, null or 'nan' (any case) give null, as does malformed text such as
    a grouped '1.234,56'. Use `is_bad_decimal_comma` to tell the two apart.
    """
    trimmed = strip_blanks(text)
    normalised = F.translate(trimmed, ",", ".")
    return F.when(
        ~_is_missing_number(trimmed) & normalised.rlike(_PLAIN_NUMBER),
        normalised.try_cast("double"),
    )


def format_decimal_comma(value: Column, scale: int = 2) -> Column:
    """Format a double with `scale` decimals, a decimal comma and no grouping.

    Rounding is half away from zero on the shortest decimal form of the
    double; a value that rounds to zero carries no sign. Null and NaN give null,
    infinite values the word Infinity.
    """
    number = F.when(~F.isnan(value), value)
    as_decimal = number.try_cast(f"decimal(38,{scale})")
    # Values beyond 38 digits have no fraction to round.
    return F.translate(F.coalesce(as_decimal.cast("string"), F.when(number.isNotNull(), F.format_string(f"%.{scale}f", number))), ".", ",")


def round_half_away(value: Column, scale: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(value, scale)


def exact_mean(column: str, scale: int) -> Column:
    """Aggregate: exact decimal mean of a double column, rounded half away from zero.

    Nulls are skipped; the result is null when no value is present and NaN when
    any value is NaN. Values are summed as decimals, so the mean depends neither
    on summation order nor on partitioning, and the final rounding uses exact
    integral division: round(|s| / n) = (|s| + n * half_unit) div (n * unit).
    Where a value or the sum is too large for that, the mean is Spark's own.
    """
    unit = f"1E-{scale}BD"
    half = f"5E-{scale + 1}BD"
    x = f"`{column}`"
    exact = f"try_cast(CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS decimal(30,10))"
    total = f"try_sum({exact})"
    n = f"count({x})"
    return F.expr(
        f"CASE WHEN bool_or(isnan({x})) THEN double('NaN') "
        f"WHEN {n} = 0 THEN NULL "
        f"WHEN count({exact}) < {n} OR {total} IS NULL THEN avg({x}) "
        f"ELSE sign({total}) * ((abs({total}) + {n} * {half}) div ({n} * {unit})) / {10 ** scale}D END"
    )
