"""Loading the export tables of a folder as datasets.

A folder holds one ``<table>.parquet`` per table. Every job below takes the
session and that folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparkboard.dataset import Dataset, product_dataset, stored_dataset, ticket_dataset
from sparkboard.sources import exports


def products(spark: SparkSession, base_dir: str) -> Dataset:
    """Product lines with typed companions."""
    return product_dataset(exports.read_table(spark, base_dir, "product_lines"),
                           exports.read_table(spark, base_dir, "export_files"))


def tickets(spark: SparkSession, base_dir: str) -> Dataset:
    """Ticket lines with typed companions."""
    return ticket_dataset(exports.read_table(spark, base_dir, "ticket_rows"),
                          exports.read_table(spark, base_dir, "export_files"))


def snapshots(spark: SparkSession, base_dir: str) -> Dataset:
    """The typed ticket Parquet export, typed by its stored types."""
    return stored_dataset(exports.read_table(spark, base_dir, "ticket_snapshots"), ("folio",))


# Reference SQL (DuckDB) used by the tests to check the jobs independently.
# The fragments restate the parsing rules in SQL over a text column ``raw``.

# Every white space character: ASCII white space, NEL, the Unicode space
# separators and the line and paragraph separators.
WHITESPACE_SQL_CLASS = (r"[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# Trim of the Unicode space separators only (keys and labels).
SPACES_SQL_CLASS = r"[\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]"


def sql_trim_spaces(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACES_SQL_CLASS}+|{SPACES_SQL_CLASS}+$', '', 'g')"


def sql_strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_SQL_CLASS}+|{WHITESPACE_SQL_CLASS}+$', '', 'g')"


def sql_match_key(expr: str) -> str:
    return f"lower({sql_trim_spaces(f'coalesce(CAST({expr} AS VARCHAR), {chr(39)}{chr(39)})')})"


def sql_label(expr: str) -> str:
    return f"coalesce({sql_trim_spaces(f'CAST({expr} AS VARCHAR)')}, '(Sin valor)')"


def sql_declared_number(raw: str, mark: str) -> str:
    """Amount text under the declared mark ``mark`` (a SQL expression)."""
    compact = f"regexp_replace(regexp_replace({raw}, '{WHITESPACE_SQL_CLASS}', '', 'g'), '^\\((.+)\\)$', '-\\1')"
    normalized = (f"(CASE WHEN {mark} = ',' THEN replace(replace({compact}, '.', ''), ',', '.') "
                  f"ELSE replace({compact}, ',', '') END)")
    return (f"(CASE WHEN regexp_full_match({normalized}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({normalized} AS DOUBLE) END)")


def sql_guessed_number(raw: str) -> str:
    """Amount text with its format guessed per value."""
    w = f"regexp_replace({raw}, '{WHITESPACE_SQL_CLASS}', '', 'g')"
    paren = f"regexp_full_match({w}, '\\(.*\\)')"
    inner = f"(CASE WHEN {paren} THEN substr({w}, 2, length({w}) - 2) ELSE {w} END)"
    negative = f"({paren} OR starts_with({inner}, '-'))"
    body = f"(CASE WHEN starts_with({inner}, '-') OR starts_with({inner}, '+') THEN substr({inner}, 2) ELSE {inner} END)"
    norm = (f"(CASE WHEN contains({body}, '.') AND contains({body}, ',') THEN "
            f"(CASE WHEN regexp_matches({body}, '\\.[^,]*$') THEN replace({body}, ',', '') "
            f"ELSE replace(replace({body}, '.', ''), ',', '.') END) "
            f"WHEN length({body}) - length(replace({body}, '.', '')) > 1 THEN replace({body}, '.', '') "
            f"WHEN length({body}) - length(replace({body}, ',', '')) > 1 THEN replace({body}, ',', '') "
            f"ELSE replace({body}, ',', '.') END)")
    value = f"(CASE WHEN regexp_full_match({norm}, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+') THEN CAST({norm} AS DOUBLE) END)"
    return f"(CASE WHEN {negative} THEN -{value} ELSE {value} END)"


def sql_timestamp(raw: str, dayfirst: str) -> str:
    """Opening text to a timestamp under ``dayfirst`` (a SQL boolean expression)."""
    trimmed = f"regexp_replace({raw}, '^{WHITESPACE_SQL_CLASS}+|{WHITESPACE_SQL_CLASS}+$', '', 'g')"
    no_fraction = f"regexp_replace({trimmed}, '([0-9]:[0-9]{{1,2}}:[0-9]{{1,2}})\\.[0-9]+$', '\\1')"
    t = f"replace(replace({no_fraction}, 'T', ' '), '-', '/')"
    clock = "( ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?)?"
    yf = f"'^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}}){clock}$'"
    yl = f"'^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){clock}$'"

    def g(pattern: str, i: int) -> str:
        return f"TRY_CAST(nullif(regexp_extract({t}, {pattern}, {i}), '') AS INTEGER)"

    def stamp(pattern: str, y: int, m: int, d: int) -> str:
        hh, mi, ss = f"coalesce({g(pattern, 5)}, 0)", f"coalesce({g(pattern, 6)}, 0)", f"coalesce({g(pattern, 8)}, 0)"
        text = (f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(pattern, y)}, {g(pattern, m)}, {g(pattern, d)}, "
                f"{hh}, {mi}, {ss})")
        ok = (f"regexp_matches({t}, {pattern}) AND {g(pattern, y)} >= 1 AND {hh} <= 23 AND {mi} <= 59 "
              f"AND {ss} <= 59")
        return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END)"

    day_month, month_day = stamp(yl, 3, 2, 1), stamp(yl, 3, 1, 2)
    return (f"coalesce({stamp(yf, 1, 2, 3)}, CASE WHEN coalesce({dayfirst}, true) THEN coalesce({day_month}, {month_day}) "
            f"ELSE coalesce({month_day}, {day_month}) END)")


def _typed_sql(table: str, amounts: list[str]) -> str:
    files = "export_files"
    columns = ", ".join(f"{sql_declared_number(f'l.{c}', 'coalesce(f.decimal_mark, chr(46))')} AS {c}_num"
                        for c in amounts)
    return (f"SELECT l.*, {sql_timestamp('l.apertura', 'f.dayfirst')} AS apertura_ts, {columns} "
            f"FROM {table} l LEFT JOIN {files} f ON l.export_id = f.export_id")


# Product lines with parsed companions, as the typed table holds them.
TYPED_PRODUCT_LINES_SQL = _typed_sql("product_lines", ["cantidad", "precio", "preciocatalogo", "subtotal", "total"])
# Ticket lines with parsed companions.
TYPED_TICKET_ROWS_SQL = _typed_sql("ticket_rows", ["personas", "totalarticulos", "subtotal", "total", "totalimpuesto"])
