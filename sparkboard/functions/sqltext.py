"""Helpers for writing Spark SQL expression text.

The parsers are written as SQL expressions and turned into Columns with one
``F.expr`` call: the same expression built from Column objects would take
dozens of calls between Python and the JVM.
"""

from __future__ import annotations


def name(column: str) -> str:
    """A column reference, quoted so any column name is safe."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """A SQL string literal holding ``value``; every character is escaped."""
    return "'" + "".join(f"\\u{ord(ch):04x}" if ch in "'\\" or not ch.isprintable() or ord(ch) > 126 else ch
                         for ch in value) + "'"


def sql_bool(value) -> str:
    """A SQL boolean: a Python bool becomes a literal, a string is an expression."""
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)
