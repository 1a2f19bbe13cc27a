"""Exports that are still raw delimited text, one row per physical line.

Each file declares its own delimiter, decimal mark and day/month order in
the file catalogue, so a single Spark job splits and types lines of many
different files at once: the per-file settings join every line (broadcast
when small), and the delimiter picks one of four precompiled patterns.

* ``normalize_headers``: clean, unique column names per file.
* ``split_lines``: cells of the header and of every data line with the
  header's cell count; other data lines are quarantined.
* ``vote_column_types``: date, number or text per file column, over all
  data lines.
* ``convert_cells``: one typed long table of every data cell.
* ``physical_types``: the type a CSV reader with a decimal comma would pick.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_declared, parse_number_guessed
from sparkboard.functions.text import strip_whitespace

DELIMITERS = (";", ",", "\t", "|")
BYTE_ORDER_MARK = "\ufeff"
VOTE_THRESHOLD = 0.6


# A quoted field: runs of non-quote characters and doubled quotes. Written
# as an unrolled loop with possessive quantifiers, so matching long fields
# does not recurse once per character.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def _field_pattern(delimiter: str) -> str:
    """A field: quoted up to a delimiter or the end of the line, or raw text.

    A field starts at the line start or right after a delimiter (a look-behind,
    so an empty first field does not swallow the delimiter that ends it).
    """
    d = {"|": "\\|", "\t": "\\t"}.get(delimiter, delimiter)
    return f"(?:^|(?<={d}))({_QUOTED}(?={d}|$)|[^{d}]*+)"


def split_cells(line: Column, delimiter: Column) -> Column:
    """The cells of one delimited line, quotes removed and doubled quotes undone."""
    raw = None
    for d in DELIMITERS:
        cells = F.regexp_extract_all(line, F.lit(_field_pattern(d)), 1)
        raw = F.when(delimiter == F.lit(d), cells) if raw is None else raw.when(delimiter == F.lit(d), cells)
    return F.transform(raw, lambda cell: F.when(
        cell.rlike("^" + _QUOTED + "$"),
        F.replace(F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell))


def _header_name(cell: Column, position: Column) -> Column:
    trimmed = strip_whitespace(F.coalesce(cell, F.lit("")))
    return F.when(trimmed == F.lit(""), F.concat(F.lit("column_"), position.cast("string"))).otherwise(trimmed)


def unique_names(cells: Column) -> Column:
    """Clean names for a header: trimmed, blank as ``column_<position>``, and a
    name equal to an earlier one ignoring case gets the smallest free ``_k``
    (k >= 2). Case is kept."""
    def add(names: Column, cell: Column) -> Column:
        base = _header_name(cell, F.size(names) + 1)
        taken = F.transform(names, lambda n: F.lower(n))
        free = F.filter(F.sequence(F.lit(2), F.size(names) + 2),
                        lambda k: ~F.array_contains(taken, F.lower(F.concat(base, F.lit("_"), k.cast("string")))))
        name = F.when(~F.array_contains(taken, F.lower(base)), base).otherwise(
            F.concat(base, F.lit("_"), F.get(free, 0).cast("string")))
        return F.concat(names, F.array(name))

    return F.aggregate(cells, F.array().cast("array<string>"), add)


def normalize_headers(export_files: DataFrame) -> DataFrame:
    """One row per file and header cell: export_id, position, raw_name, column_name."""
    named = export_files.select("export_id", "header", unique_names(F.col("header")).alias("names"))
    return named.select("export_id", F.posexplode(F.arrays_zip("header", "names")).alias("i", "z")).select(
        "export_id", (F.col("i") + 1).cast("int").alias("position"),
        F.col("z.header").alias("raw_name"), F.col("z.names").alias("column_name"))


@dataclass(frozen=True)
class SplitLines:
    """Cells of good lines (long), header cells per file, quarantined lines, and good data lines with all their cells."""

    cells: DataFrame
    quarantine: DataFrame
    headers: DataFrame
    rows: DataFrame


def split_lines(export_text: DataFrame, export_files: DataFrame) -> SplitLines:
    """Splits every raw line on its file's delimiter.

    Line 1 is the header, with a leading byte-order mark dropped. Empty lines
    give nothing. A data line whose cell count differs from its header's is
    quarantined with its text instead of producing cells.
    """
    files = export_files.select("export_id", "delimiter")
    lines = export_text.join(files, "export_id").where(F.col("line") != F.lit(""))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")).otherwise(
        F.col("line"))
    split = lines.select("export_id", "line_no", "line", split_cells(text, F.col("delimiter")).alias("cells"))
    headers = split.where(F.col("line_no") == 1).select("export_id", F.size("cells").alias("expected"))
    checked = split.join(headers, "export_id", "left")
    good = checked.where((F.col("line_no") == 1) | (F.size("cells") == F.col("expected")))
    bad = checked.where((F.col("line_no") != 1) & (F.col("expected").isNull() | (F.size("cells") != F.col("expected"))))
    cells = good.select("export_id", "line_no", F.posexplode("cells").alias("i", "cell")).select(
        "export_id", "line_no", (F.col("i") + 1).cast("int").alias("position"), "cell")
    quarantine = bad.select("export_id", "line_no", "line", F.size("cells").alias("cells"),
                            F.col("expected"))
    header_cells = split.where(F.col("line_no") == 1).select("export_id", F.col("cells").alias("header"))
    rows = good.where(F.col("line_no") > 1).select("export_id", "line_no", "cells")
    return SplitLines(cells, quarantine, header_cells, rows)


def wide_lines(split: SplitLines, export_files: DataFrame, columns: list[str]) -> DataFrame:
    """The good data lines with ``columns`` as their own columns, found by header name ignoring case.

    ``row_no`` counts data lines from 1. A column that a file's header lacks is
    null; cells keep their text.
    """
    names = export_files.select("export_id", F.transform(unique_names(F.col("header")), lambda n: F.lower(n)).alias("names"))
    found = split.rows.join(names, "export_id")
    cells = [F.get("cells", F.array_position("names", F.lit(c)) - 1).alias(c) for c in columns]
    return found.select("export_id", (F.col("line_no") - 1).alias("row_no"), *cells)


def _settings(export_files: DataFrame) -> DataFrame:
    return export_files.select("export_id", "decimal_mark", "dayfirst")


def is_vote_empty(cell: Column) -> Column:
    return cell.isNull() | (cell == F.lit("")) | (cell == F.lit(" "))


def vote_column_types(split: SplitLines, export_files: DataFrame) -> DataFrame:
    """Date, number or text per file column, by the share of cells that parse.

    A column is a date when at least 60% of its non-empty data cells parse as
    a date (with the file's day/month order), else a number when 60% parse as
    a number (format guessed per value), else text.
    """
    headers = normalize_headers(split.headers)
    data = split.cells.where(F.col("line_no") > 1).join(_settings(export_files), "export_id")
    cell = F.col("cell")
    filled = ~is_vote_empty(cell)
    votes = data.groupBy("export_id", "position").agg(
        F.count_if(filled).alias("non_empty"),
        F.count_if(filled & parse_timestamp("`cell`", "`dayfirst`").isNotNull()).alias("dates"),
        F.count_if(filled & parse_number_guessed("`cell`").isNotNull()).alias("numbers"),
    )
    joined = headers.join(votes, ["export_id", "position"], "left")
    non_empty = F.coalesce(F.col("non_empty"), F.lit(0)).cast("bigint")
    date_share = F.when(non_empty > 0, F.col("dates") / non_empty)
    number_share = F.when(non_empty > 0, F.col("numbers") / non_empty)
    logical = (F.when(date_share >= VOTE_THRESHOLD, F.lit("date"))
               .when(number_share >= VOTE_THRESHOLD, F.lit("number")).otherwise(F.lit("text")))
    return joined.select("export_id", "position", "column_name", non_empty.alias("non_empty"),
                         date_share.alias("date_share"), number_share.alias("number_share"),
                         logical.alias("logical_type"))


def convert_cells(split: SplitLines, types: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every data cell with its original text and its parsed number or time."""
    data = (split.cells.where(F.col("line_no") > 1)
            .join(types.select("export_id", "position", "column_name", "logical_type"),
                  ["export_id", "position"])
            .join(_settings(export_files), "export_id"))
    cell = F.col("cell")
    return data.select(
        "export_id", "line_no", "column_name", "logical_type", cell.alias("raw_value"),
        F.when(F.col("logical_type") == "number", parse_number_declared("`cell`", "`decimal_mark`"))
        .alias("number_value"),
        F.when(F.col("logical_type") == "date", parse_timestamp("`cell`", "`dayfirst`")).alias("date_value"),
    )


def physical_types(split: SplitLines, export_files: DataFrame) -> DataFrame:
    """bigint, double, boolean or string per file column, as a CSV reader would pick.

    Over the trimmed non-empty data cells: bigint when all are signed
    integers in 64-bit range; double when all are plain decimals using the
    file's decimal mark and no thousands mark; boolean when all are
    true/false in any case; otherwise, or with no non-empty cell, string.
    """
    data = split.cells.where(F.col("line_no") > 1).join(_settings(export_files), "export_id")
    cell = strip_whitespace(F.col("cell"))
    filled = cell != F.lit("")
    integer = cell.rlike("^[+-]?[0-9]+$") & cell.try_cast("bigint").isNotNull()
    decimal = F.when(F.col("decimal_mark") == F.lit(","), cell.rlike("^[+-]?[0-9]+(,[0-9]+)?$")).otherwise(
        cell.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
    boolean = F.lower(cell).isin("true", "false")
    stats = data.groupBy("export_id", "position").agg(
        F.count_if(filled).alias("filled"),
        F.count_if(filled & ~integer).alias("not_integer"),
        F.count_if(filled & ~decimal).alias("not_decimal"),
        F.count_if(filled & ~boolean).alias("not_boolean"),
    )
    positions = split.cells.where(F.col("line_no") == 1).select("export_id", "position")
    joined = positions.join(stats, ["export_id", "position"], "left")
    kind = (F.when(F.coalesce(F.col("filled"), F.lit(0)) == 0, F.lit("string"))
            .when(F.col("not_integer") == 0, F.lit("bigint"))
            .when(F.col("not_decimal") == 0, F.lit("double"))
            .when(F.col("not_boolean") == 0, F.lit("boolean"))
            .otherwise(F.lit("string")))
    return joined.select("export_id", "position", kind.alias("physical_type"))
