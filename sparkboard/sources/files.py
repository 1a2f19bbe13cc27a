"""Reading export files from storage: delimited text with a header line.

Exports come with a declared delimiter and encoding. Spark's CSV reader does
the splitting and quoting (doubled quotes, optional multi-line fields); the
column names come from the raw header row, cleaned and de-duplicated the same
way as for split exports, so a header with repeated or blank names still
reads. Every column is read as text; ``profile_text_columns`` and
``add_typed_columns`` then vote and type it.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkboard.functions import sqltext
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_declared
from sparkboard.session import new_work_dir
from sparkboard.sources.exports import materialize
from sparkboard.sources.raw_text import BYTE_ORDER_MARK, unique_names

MALFORMED = "malformed_line"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Declared encodings and the Java charset that reads them; a byte-order mark
# left by utf-8-sig is removed from the first header cell.
CHARSETS = {"utf-8": "UTF-8", "utf8": "UTF-8", "utf-8-sig": "UTF-8", "utf8-sig": "UTF-8",
            "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
            "cp1252": "windows-1252", "windows-1252": "windows-1252"}


def charset(encoding: str | None) -> str:
    return CHARSETS.get(str(encoding or "utf-8").strip().lower(), "UTF-8")


def _reader(spark: SparkSession, delimiter: str, encoding: str | None, multiline: bool):
    return (spark.read.option("sep", delimiter).option("encoding", charset(encoding))
            .option("quote", '"').option("escape", '"').option("multiLine", "true" if multiline else "false")
            .option("mode", "PERMISSIVE"))


def header_names(spark: SparkSession, path: str, delimiter: str = ",", encoding: str | None = "utf-8",
                 multiline: bool = False) -> list[str]:
    """Clean, unique column names from the header row of the file(s) at ``path``."""
    first = _reader(spark, delimiter, encoding, multiline).option("header", "false").csv(path).limit(1)
    cells = [F.regexp_replace(F.col(c), "^" + BYTE_ORDER_MARK, "") for c in first.columns]
    row = first.select(unique_names(F.array(*cells)).alias("names")).first()
    return list(row["names"]) if row else []


def read_export_csv(spark: SparkSession, path: str, delimiter: str = ",", encoding: str | None = "utf-8",
                    multiline: bool = False) -> DataFrame:
    """The data lines of delimited export file(s) at ``path`` as text columns.

    Files under one path must share their header. Quoted fields may hold the
    delimiter and doubled quotes; with ``multiline`` they may hold newlines
    too (such files cannot be split across tasks).
    """
    names = header_names(spark, path, delimiter, encoding, multiline)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return _reader(spark, delimiter, encoding, multiline).option("header", "true").schema(schema).csv(path)


def add_typed_columns(df: DataFrame, types: dict[str, str], decimal_mark: str = ".",
                      dayfirst: bool = True) -> DataFrame:
    """Adds ``<c>_ts`` for date-voted and ``<c>_num`` for number-voted columns."""
    companions = {}
    for column, kind in types.items():
        if kind == "date":
            companions[f"{column}_ts"] = parse_timestamp(sqltext.name(column), dayfirst)
        elif kind == "number":
            companions[f"{column}_num"] = parse_number_declared(sqltext.name(column), decimal_mark)
    return df.withColumns(companions) if companions else df


@dataclass(frozen=True)
class ScannedFiles:
    """Cells of the good data lines by header name, and the lines that don't fit their header."""

    cells: DataFrame
    malformed: DataFrame


def read_layout(spark: SparkSession, folder: str, delimiter: str, encoding: str, width: int, ids: list[int]) -> DataFrame:
    """export_id, malformed_line and cells of the files of one layout; only their own folders are listed."""
    columns = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{c} string" for c in columns) + f", {MALFORMED} string, export_id bigint"
    lines = (_reader(spark, delimiter, encoding, False).schema(schema).option("basePath", folder)
             .option("header", "true").option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", "false")
             .csv([f"{folder}/export_id={i}" for i in ids]))
    return lines.select("export_id", MALFORMED, F.array(*[F.coalesce(c, F.lit("")) for c in columns]).alias("cells"))


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Folders are listed by a few tasks for each core, not by one for each folder, as each task reports to the driver."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def scan_export_files(spark: SparkSession, folder: str, export_files: DataFrame) -> ScannedFiles:
    """Reads the files of a catalogue from ``folder``/export_id=<id>/, one read for each layout.

    A layout is a delimiter, an encoding and a number of columns, so there are few
    of them however many files there are. Each file's cells take their names from
    its own header. A line with more or fewer cells than the header, or an unclosed
    quote, goes to ``malformed`` as it stands; files that were never delivered give
    nothing. Empty cells are ''. The parsed lines are written once, for both outputs.
    """
    catalogue = export_files.where(F.size("header") > 0)
    with few_listing_tasks(spark):
        present = spark.read.format("binaryFile").load(folder)
    delivered = present.select(F.col("export_id").cast("bigint")).distinct() if "export_id" in present.columns else catalogue.select("export_id").limit(0)
    layouts = catalogue.join(delivered, "export_id", "left_semi").groupBy("delimiter", "encoding", F.size("header").alias("width")).agg(F.collect_set("export_id").alias("ids")).collect()
    with few_listing_tasks(spark):
        read = [read_layout(spark, folder, **layout.asDict()) for layout in layouts]
    lines = reduce(DataFrame.unionByName, read) if read else spark.createDataFrame([], f"export_id bigint, {MALFORMED} string, cells array<string>")
    lines = materialize(lines, new_work_dir(spark, "scanned_files"))
    names = catalogue.select("export_id", unique_names(F.col("header")).alias("names"))
    good = lines.where(F.col(MALFORMED).isNull()).join(names, "export_id")
    cells = good.select("export_id", F.explode(F.arrays_zip("names", "cells")).alias("c"))
    return ScannedFiles(cells.select("export_id", F.col("c.names").alias("column_name"), F.col("c.cells").alias("value")),
                        lines.where(F.col(MALFORMED).isNotNull()).select("export_id", F.col(MALFORMED).alias("line")))
