"""Lenient and strict conversions of columns to numbers, dates and ids.

Spark runs with ANSI mode on, where ``cast`` raises on junk.  These
builders go through ``try_cast`` and regular expressions so that junk
becomes null instead, and NaN (a value in Spark, a missing value in the
feeds' semantics) becomes null too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction) and an optional exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_TEXT = rf"^{DECIMAL_NUMBER}$"

# White space in the Unicode sense: separators, C0 controls \t..\r,
# the information separators \x1c..\x1f and NEL.
WS_CLASS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"

# A decimal number surrounded by optional white space; group 1 is the number.
PADDED_DECIMAL = rf"^{WS_CLASS}*({DECIMAL_NUMBER}){WS_CLASS}*$"

# An ISO calendar day, optionally with a midnight time part.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$"


def strip_ws(c: Column) -> Column:
    """Remove white space (any Unicode space, tabs, line breaks) from both ends."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def null_nan(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))


def text_to_double(c: Column) -> Column:
    """Text that is a finite decimal number after stripping spaces, else null.

    The input is referenced once (one regular expression extracts the
    number or ""), so nesting this inside other text functions never
    multiplies the work.
    """
    v = F.regexp_extract(c, PADDED_DECIMAL, 1).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def to_double(c: Column, dtype: T.DataType) -> Column:
    """Lenient number of a column of the given type: junk and NaN become null."""
    if isinstance(dtype, T.StringType):
        return text_to_double(c)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return null_nan(c.cast("double"))
    return null_nan(c.try_cast("double"))


def to_whole_number(c: Column, dtype: T.DataType, name: str) -> Column:
    """A whole-number id as bigint; junk becomes null, a fractional value fails the job."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    d = to_double(c, dtype)
    return (
        F.when(d.isNull(), F.lit(None).cast("bigint"))
        .when(
            d != F.floor(d),
            F.raise_error(F.concat(F.lit(f"fractional id in column {name}: "), d.cast("string"))).cast("bigint"),
        )
        .otherwise(d.cast("bigint"))
    )


def to_timestamp_ntz(c: Column, dtype: T.DataType) -> Column:
    """Timestamp without time zone; junk text becomes null."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        return c.try_cast("timestamp_ntz")
    return c.cast("timestamp_ntz")


def parse_iso_day(c: Column) -> Column:
    """yyyy-MM-dd naming a real day, optionally followed by T00:00:00; else null."""
    return F.when(c.rlike(ISO_DAY_TEXT), F.substring(c, 1, 10).try_cast("date"))


def strict_date(c: Column, name: str = "date") -> Column:
    """A yyyy-MM-dd date; a value that is not null and does not parse fails the job."""
    text = c.cast("string")
    parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    failure = F.raise_error(F.concat(F.lit(f"unparseable {name}: "), text)).cast("date")
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))


def month_text(d: Column) -> Column:
    """YYYY-MM of a date or wall-clock timestamp, independent of the session time zone."""
    day = d.cast("date").cast("string")
    return F.substring(day, F.lit(1), F.length(day) - 3)
