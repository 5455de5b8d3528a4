"""Column expressions that turn raw CSV line bytes into text.

Files arrive in ISO-8859-1 or UTF-8 (sometimes with a byte-order mark), and
some keep a trailing carriage return. Decoding stays on the JVM: UTF-8
validity is checked with `try_validate_utf8`, so no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"
_LEADING_BOM = "^\ufeff"
_TRAILING_CR = "\r\\z"


def drop_trailing_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, _TRAILING_CR, "")


def drop_leading_bom(text: Column) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(text, _LEADING_BOM, "")


def is_valid_utf8(raw: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.try_validate_utf8(raw.cast("string")).isNotNull()


def is_ascii(raw: Column) -> Column:
    """True when every byte is below 128."""
    as_text = F.try_validate_utf8(raw.cast("string"))
    return F.coalesce(F.octet_length(raw) == F.char_length(as_text), F.lit(False))


def decode_detected(raw: Column) -> Column:
    """UTF-8 when the bytes are valid UTF-8 (byte-order mark dropped), else ISO-8859-1."""
    utf8 = F.try_validate_utf8(raw.cast("string"))
    return F.when(utf8.isNotNull(), drop_leading_bom(utf8)).otherwise(F.decode(raw, LATIN1))


def decode_declared(raw: Column, encoding: Column) -> Column:
    """Decode with the declared encoding, falling back to detection when it is null.

    Declared UTF-8 drops a leading byte-order mark; malformed sequences become
    U+FFFD instead of failing the job.
    """
    upper = F.upper(encoding)
    utf8 = drop_leading_bom(F.make_valid_utf8(raw.cast("string")))
    latin1 = F.decode(raw, LATIN1)
    return (
        F.when(encoding.isNull(), decode_detected(raw))
        .when(upper.isin("UTF-8", "UTF8"), utf8)
        .otherwise(latin1)
    )


def decode_line(raw: Column, encoding: Column | None = None) -> Column:
    """Decoded line text without its trailing carriage return."""
    text = decode_detected(raw) if encoding is None else decode_declared(raw, encoding)
    return drop_trailing_cr(text)
