"""Date-time parsing and bucketing as Column expressions.

Exports write opening times in many layouts (``dd/MM/yyyy HH:mm:ss``,
``d-M-yyyy H:mm``, ``yyyy/MM/dd HH:mm``, ISO with ``T`` and milliseconds).
``parse_timestamp`` reads all of them with one whole-string parser: the text
is normalized, split into fields and assembled with
``try_make_timestamp_ntz``, so no session time zone is involved and an
impossible calendar date is NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkboard.functions.sqltext import sql_bool, text
from sparkboard.functions.text import WHITESPACE

# A four-digit year (not 0000) and an optional clock time kept as one group.
_YEAR = r"(?!0000)([0-9]{4})"
_CLOCK = r"( [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?"
YEAR_FIRST = "^" + _YEAR + r"/([0-9]{1,2})/([0-9]{1,2})" + _CLOCK + "$"
YEAR_LAST = r"^([0-9]{1,2})/([0-9]{1,2})/" + _YEAR + _CLOCK + "$"

# How every date-time text begins.
DATE_START = f"^[{WHITESPACE}]*+[0-9]{{1,4}}[/-]"

# Bucket label patterns per granularity; any other granularity means day.
BUCKET_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def normalized_datetime_sql(expr: str) -> str:
    """SQL text: trimmed, fractional seconds dropped, 'T' as ' ' and '-' as '/'."""
    s = f"btrim(CAST({expr} AS STRING), {text(WHITESPACE)})"
    fraction = text("([0-9]:[0-9]{1,2}:[0-9]{1,2})[.][0-9]+$")
    return (f"translate(CASE WHEN contains({s}, '.') THEN regexp_replace({s}, {fraction}, '$1') "
            f"ELSE {s} END, 'T-', ' /')")


# One pattern for every layout: year-first (groups 1-4), year-last
# (groups 5-8) or anything else (no group).
_ANY_LAYOUT = "(?s)" + YEAR_FIRST + "|" + YEAR_LAST + "|^.*$"
# ISO text of the first candidate: year-first text gives its year/month/day
# (groups 5-8 are empty), year-last text its preferred day/month order
# (groups 1-4 are empty). The second candidate is the other order. Text of
# no layout gives '--', which no cast accepts.
_DAY_FIRST = ("$1$7-$2$6-$3$5$4$8", "$7-$5-$6$8")
_MONTH_FIRST = ("$1$7-$2$5-$3$6$4$8", "$7-$6-$5$8")


def timestamp_sql(expr: str, dayfirst_sql: str = "true") -> str:
    """SQL text of ``parse_timestamp`` over SQL expressions."""
    normalized = normalized_datetime_sql(expr)
    prefer_day = f"coalesce({dayfirst_sql}, true)"

    def candidate(i: int) -> str:
        order = f"CASE WHEN {prefer_day} THEN {text(_DAY_FIRST[i])} ELSE {text(_MONTH_FIRST[i])} END"
        return f"try_cast(regexp_replace({normalized}, {text(_ANY_LAYOUT)}, {order}) AS TIMESTAMP_NTZ)"

    parsed = f"coalesce({candidate(0)}, {candidate(1)})"
    # Text that begins otherwise skips the parse.
    return f"CASE WHEN CAST({expr} AS STRING) RLIKE {text(DATE_START)} THEN {parsed} END"


def normalize_datetime_text(expr: str) -> Column:
    """Trims, drops fractional seconds and reads 'T' as ' ' and '-' as '/'."""
    return F.expr(normalized_datetime_sql(expr))


def parse_timestamp(expr: str, dayfirst=True) -> Column:
    """Text to ``timestamp_ntz``; NULL when the text is not a valid date-time.

    After normalization the whole text must be a date, optionally followed by
    a space and ``H:m`` or ``H:m:s``. Dates are tried as year/month/day, then
    in the preferred order (day/month/year when ``dayfirst``, else
    month/day/year), then the other order; the first valid date wins. Years
    have four digits.

    A ``regexp_replace`` rewrites the text as ISO text in the first order to
    try, and again in the other order only if that fails; the
    string-to-``timestamp_ntz`` cast checks the calendar date and the clock
    without any time zone.
    ``expr`` is a SQL expression (for example a quoted column name) and
    ``dayfirst`` a Python bool or a SQL boolean expression.
    """
    return F.expr(timestamp_sql(expr, sql_bool(dayfirst)))


def has_clock_time(expr: str) -> Column:
    """True when a date-time text carries a time of day."""
    return F.expr(f"contains({normalized_datetime_sql(expr)}, ':')")


def date_bucket(ts: Column, granularity: str = "day") -> Column:
    """Bucket label of a timestamp: 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd'."""
    pattern = BUCKET_FORMATS.get(str(granularity or "").strip().lower(), BUCKET_FORMATS["day"])
    return F.date_format(ts, pattern)


def iso_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', with '.' and six digits when microseconds are not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        micros == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), micros))
