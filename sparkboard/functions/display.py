"""Output projections: JSON-safe values and es-MX display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkboard.functions.dates import iso_text

# Text shown for a missing value.
MISSING_TEXT = "-"


def json_safe_double(c: Column) -> Column:
    """The value as double; NaN and infinities become NULL."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def json_safe_time(c: Column) -> Column:
    """A timestamp as ISO text with a space separator (see ``iso_text``)."""
    return iso_text(c)


def _grouped(c: Column, decimals: int) -> Column:
    """Absolute value rounded half away from zero, with ',' thousands."""
    rounded = F.round(F.abs(c).cast("decimal(38,10)"), decimals)
    return F.format_number(rounded, decimals)


def _signed(c: Column, body: Column, prefix: str = "") -> Column:
    sign = F.when(c.cast("decimal(38,10)") < 0, F.lit("-")).otherwise(F.lit(""))
    # a value that rounds to zero shows no sign
    zero = F.regexp_replace(body, "[0,.]", "") == F.lit("")
    return F.when(c.isNull(), F.lit(MISSING_TEXT)).otherwise(
        F.concat(F.when(zero, F.lit("")).otherwise(sign), F.lit(prefix), body))


def format_currency(c: Column) -> Column:
    """'$1,234.50' style: two decimals, '-' before the '$' for negatives."""
    return _signed(c, _grouped(c, 2), "$")


def format_integer(c: Column) -> Column:
    """Whole number with ',' thousands."""
    return _signed(c, _grouped(c, 0))


def format_number(c: Column) -> Column:
    """No decimals when whole, else exactly two, with ',' thousands."""
    whole = c.cast("double") == F.floor(c.cast("double"))
    return F.when(whole, format_integer(c)).otherwise(_signed(c, _grouped(c, 2)))


FORMATTERS = {"currency": format_currency, "integer": format_integer, "number": format_number}


def format_measure(c: Column, mode: str) -> Column:
    """Display text of a measure in one of the dashboard formats."""
    return FORMATTERS.get(mode, format_number)(c)
