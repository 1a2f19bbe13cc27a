"""Text keys and labels.

A dashboard compares text by a *match key* (case and outer spaces ignored)
but groups and displays it by a *label* (outer spaces trimmed, case kept).
Both are plain Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkboard.functions.sqltext import text as sql_literal

# Unicode space separators trimmed from keys and labels: U+0020, U+00A0,
# U+1680, U+2000-U+200A, U+202F, U+205F and U+3000. Tabs are not included.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)

# Label shown for a missing category.
NULL_LABEL = "(Sin valor)"

# White space of any kind: ASCII white space, the information separators
# U+001C-U+001F, NEL, the Unicode space separators and the line and
# paragraph separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85" + SPACE_SEPARATORS[1:] + "\u2028\u2029"
)


def as_column(value) -> Column:
    """A Column for a column name, a Column, or a Python literal."""
    if isinstance(value, Column):
        return value
    return F.lit(value)


def trim_spaces(c: Column) -> Column:
    """Removes leading and trailing Unicode space separators."""
    return F.btrim(c, F.lit(SPACE_SEPARATORS))


def strip_whitespace(c: Column) -> Column:
    """Removes leading and trailing white space of any kind, tabs included."""
    return F.btrim(c, F.lit(WHITESPACE))


def remove_whitespace(c: Column) -> Column:
    """Removes every white space character, inside the text too."""
    return F.translate(c, WHITESPACE, "")


def match_key_sql(expr: str) -> str:
    """SQL text of ``match_key`` over a SQL expression."""
    return f"lower(btrim(coalesce(CAST({expr} AS STRING), ''), {sql_literal(SPACE_SEPARATORS)}))"


def label_sql(expr: str, null_label: str = NULL_LABEL) -> str:
    """SQL text of ``category_label`` over a SQL expression."""
    return f"coalesce(btrim(CAST({expr} AS STRING), {sql_literal(SPACE_SEPARATORS)}), {sql_literal(null_label)})"


def match_key(c: Column) -> Column:
    """Filter key: NULL as '', outer space separators removed, lower case."""
    return F.lower(trim_spaces(F.coalesce(c.cast("string"), F.lit(""))))


def category_label(c: Column, null_label: str = NULL_LABEL) -> Column:
    """Chart label: outer space separators removed, case kept, NULL as a label.

    A blank text stays ''.
    """
    return F.coalesce(trim_spaces(c.cast("string")), F.lit(null_label))


def is_empty_cell(c: Column) -> Column:
    """True for NULL, '' or a single space: the cells a type vote skips."""
    return c.isNull() | (c == F.lit("")) | (c == F.lit(" "))


def is_blank_cell(c: Column) -> Column:
    """True for NULL or text made only of white space."""
    return c.isNull() | (strip_whitespace(c) == F.lit(""))
