"""Locale-aware number parsing as Column expressions.

Two parsers exist on purpose. Columns of an export are read under the file's
declared decimal mark (``parse_number_declared``); literals typed by a user
and the type vote guess the format per value (``parse_number_guessed``).
With a decimal comma, ``1.234`` is 1234 in a column but 1.234 as a literal.

Both are mostly ``translate`` and anchored patterns, and each intermediate
value is referenced a bounded number of times, so the generated code stays
small. Spark's own string-to-double cast is too lenient (``1d``, ``NaN``,
``1e5`` all parse), so every cast is guarded by a character check and uses
``try_cast``; misplaced signs or a second point fail the cast, giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkboard.functions.sqltext import text
from sparkboard.functions.text import WHITESPACE

NUMBER_CHARACTERS = "0123456789.+-"

# Most amounts are plain and most other text holds a character that no amount has:
# both are told by one pattern, so the full rules run for the rest only.
AMOUNT_TEXT = f"^[0-9.,+(){WHITESPACE}-]*+\\z"
_PLAIN = r"^-?[0-9]++(?:[.,][0-9]++)?\z"


def declared_number_sql(expr: str, decimal_mark_sql: str) -> str:
    """SQL text of ``parse_number_declared`` over SQL expressions."""
    w = f"translate(CAST({expr} AS STRING), {text(WHITESPACE)}, '')"
    t = (f"CASE WHEN startswith({w}, '(') THEN regexp_replace({w}, "
         f"{text(chr(94) + chr(92) + '((.+)' + chr(92) + ')$')}, '-$1') ELSE {w} END")
    normalized = (f"CASE WHEN {decimal_mark_sql} = ',' THEN translate({t}, ',.', '.') "
                  f"ELSE translate({t}, '.,', '.') END")
    return (f"CASE WHEN translate({t}, '{NUMBER_CHARACTERS},', '') = '' "
            f"THEN try_cast({normalized} AS DOUBLE) END")


def guessed_number_sql(expr: str) -> str:
    """SQL text of ``parse_number_guessed`` over a SQL expression."""
    w = f"translate(CAST({expr} AS STRING), {text(WHITESPACE)}, '')"
    signed = (f"CASE WHEN startswith({w}, '(') THEN regexp_replace({w}, "
              f"{text(chr(94) + chr(92) + '([+-]?(.*)' + chr(92) + ')$')}, '-$1') ELSE {w} END")
    body = (f"CASE WHEN startswith({signed}, '-') OR startswith({signed}, '+') THEN substr({signed}, 2) "
            f"ELSE {signed} END")
    both = f"(contains({body}, '.') AND contains({body}, ','))"
    normalized = (f"CASE WHEN {both} AND {body} RLIKE '[.][^,]*$' THEN translate({body}, ',', '') "
                  f"WHEN {both} THEN translate({body}, ',.', '.') "
                  f"WHEN {body} RLIKE '[.].*[.]' THEN translate({body}, '.', '') "
                  f"WHEN {body} RLIKE ',.*,' THEN translate({body}, ',', '') "
                  f"ELSE translate({body}, ',', '.') END")
    value = (f"(CASE WHEN translate({body}, '0123456789.,', '') = '' THEN try_cast({normalized} AS DOUBLE) END) "
             f"* (CASE WHEN startswith({signed}, '-') THEN -1.0D ELSE 1.0D END)")
    raw = f"CAST({expr} AS STRING)"
    return (f"CASE WHEN {raw} RLIKE {text(_PLAIN)} THEN try_cast(translate({raw}, ',', '.') AS DOUBLE) "
            f"WHEN {raw} RLIKE {text(AMOUNT_TEXT)} AND {raw} RLIKE '[0-9]' THEN {value} END")


def parse_number_declared(expr: str, decimal_mark="'.'") -> Column:
    """Text to double under a declared decimal mark (',' or '.').

    White space is removed, ``(x)`` reads as ``-x``, every thousands mark
    (the other mark) is dropped and the decimal mark becomes a point. The
    result must be an optional sign, digits and an optional fraction.
    ``expr`` and ``decimal_mark`` are SQL expressions (for example a quoted
    column name); a one-character mark may also be given as ',' or '.'.
    """
    mark = text(decimal_mark) if decimal_mark in (",", ".") else decimal_mark
    return F.expr(declared_number_sql(expr, mark))


def parse_number_guessed(expr: str) -> Column:
    """Text to double, guessing the number format of each value.

    ``(x)`` means ``-x`` and ``x`` may carry its own sign; a leading '+' or
    '-' is allowed. With both '.' and ',' the rightmost is the decimal point
    and the other kind is a thousands mark; a mark repeated alone is a
    thousands mark; a single mark is the point. The rest must be digits.
    ``expr`` is a SQL expression, for example a quoted column name.
    """
    return F.expr(guessed_number_sql(expr))


def exact_sum_sql(value: str) -> str:
    """SQL text of the sum of a double expression, returned as double.

    The first six decimals of values below 1e22 are added as decimals, so the
    sum of ordinary amounts does not depend on partitioning or row order. What
    a decimal leaves over (0 for ordinary amounts) is added as a double.
    """
    fits = f"try_cast({value} AS DECIMAL(28,6))"
    rest = f"sum({value} - coalesce(CAST({fits} AS DOUBLE), 0D))"
    return f"({rest} + coalesce(CAST(sum({fits}) AS DOUBLE), 0D))"


def exact_sum(value: str) -> Column:
    """Sum of the non-NULL values of a SQL expression (see ``exact_sum_sql``)."""
    return F.expr(exact_sum_sql(value))


def exact_mean(value: str) -> Column:
    """Mean of the non-NULL values: the exact sum divided by the count."""
    return F.expr(f"try_divide({exact_sum_sql(value)}, count({value}))")
