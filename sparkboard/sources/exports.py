"""Point-of-sale export tables and their typed companions.

Exports arrive per branch and period as delimited text with Spanish headers.
Once split, every cell is a string; ``add_companions`` adds a parsed double
or timestamp next to each amount and opening-time column, using the decimal
mark and day/month order of the file (``export_files``) each line came from.
The original text is always kept for display.

The per-file settings are a narrow projection of the file catalogue, one row
per file. Spark broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond that, so the size check is Spark's own.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions import sqltext
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_declared

PRODUCT_TEXT_COLUMNS = [
    "apertura", "hora", "producto", "grupo", "clasificacion", "cantidad",
    "precio", "preciocatalogo", "subtotal", "total", "mesero",
]
PRODUCT_AMOUNTS = ["cantidad", "precio", "preciocatalogo", "subtotal", "total"]

TICKET_TEXT_COLUMNS = [
    "empresa", "apertura", "personas", "totalarticulos", "subtotal", "total",
    "totalimpuesto", "pagado", "cancelado",
]
TICKET_AMOUNTS = ["personas", "totalarticulos", "subtotal", "total", "totalimpuesto"]

SNAPSHOT_MEASURES = ["personas", "totalarticulos", "subtotal", "totalimpuesto", "total"]

TIME_COLUMN = "apertura"


_TEXT = " string, "
# Stored layouts of the export tables. Reading with a declared schema skips
# schema inference, which would otherwise open file footers on every read.
SCHEMAS = {
    "export_files": ("export_id bigint, file_name string, source_kind string, delimiter string, "
                     "decimal_mark string, encoding string, dayfirst boolean, period_start timestamp_ntz, "
                     "period_end timestamp_ntz, modified_at timestamp_ntz, size_bytes bigint, "
                     "header array<string>, loaded boolean"),
    "product_lines": "export_id bigint, row_no int, " + _TEXT.join(PRODUCT_TEXT_COLUMNS) + " string",
    "ticket_rows": "export_id bigint, row_no int, " + _TEXT.join(TICKET_TEXT_COLUMNS) + " string",
    "export_text": "export_id bigint, line_no int, line string",
    "export_requests": ("request_id bigint, branch string, source_kind string, period_start timestamp_ntz, "
                        "period_end timestamp_ntz, requested_at timestamp_ntz, export_id bigint"),
    "ticket_snapshots": ("folio bigint, empresa string, apertura timestamp_ntz, cierre timestamp_ntz, "
                         "personas int, totalarticulos double, subtotal decimal(12,2), "
                         "totalimpuesto decimal(12,2), total decimal(12,2), pagado boolean, "
                         "cancelado boolean, mesero string"),
    "saved_views": ("view_id bigint, source_kind string, title string, date_column string, "
                    "range_enabled boolean, range_start string, range_end string, "
                    "filters array<struct<column:string,operator:string,value:string,values:array<string>>>"),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads a table; export tables are read with their declared layout."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def file_settings(export_files: DataFrame) -> DataFrame:
    """One row per export file: its id, decimal mark and day/month order."""
    return export_files.select("export_id", "decimal_mark", "dayfirst")


def companion_columns(amounts: list[str], time_column: str | None = TIME_COLUMN,
                      decimal_mark_sql: str = "`decimal_mark`",
                      dayfirst_sql: str = "`dayfirst`") -> dict[str, Column]:
    """Parsed companions: ``<time>_ts`` and ``<amount>_num`` per amount column.

    The decimal mark and day/month order are SQL expressions, by default the
    columns joined from the file settings.
    """
    out: dict[str, Column] = {}
    if time_column:
        out[f"{time_column}_ts"] = parse_timestamp(sqltext.name(time_column), dayfirst_sql)
    for column in amounts:
        out[f"{column}_num"] = parse_number_declared(sqltext.name(column), decimal_mark_sql)
    return out


@lru_cache(maxsize=64)
def _file_companions(amounts: tuple[str, ...], time_column: str | None) -> tuple[Column, ...]:
    """Companion expressions parsed with each line's file settings.

    The expressions only name columns, so they are built once and reused by
    every DataFrame that types the same columns.
    """
    companions = companion_columns(list(amounts), time_column, "coalesce(`decimal_mark`, '.')",
                                   "coalesce(`dayfirst`, true)")
    return tuple(expr.alias(name) for name, expr in companions.items())


def add_companions(lines: DataFrame, export_files: DataFrame, amounts: list[str],
                   time_column: str | None = TIME_COLUMN) -> DataFrame:
    """Keeps every line and column, and appends the parsed companions.

    A left join keeps lines whose file is missing from the catalogue; their
    companions are parsed with a point decimal mark and day-first dates.
    """
    original = lines.columns
    joined = lines.join(file_settings(export_files), "export_id", "left")
    return joined.select(*[F.col(c) for c in original], *_file_companions(tuple(amounts), time_column))


def typed_product_lines(product_lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Product lines with ``apertura_ts`` and the five ``*_num`` amounts."""
    return add_companions(product_lines, export_files, PRODUCT_AMOUNTS)


def typed_ticket_rows(ticket_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Ticket lines with ``apertura_ts`` and the five ``*_num`` amounts.

    The payment and cancellation flags stay text.
    """
    return add_companions(ticket_rows, export_files, TICKET_AMOUNTS)


def snapshot_measures(snapshots: DataFrame) -> DataFrame:
    """Typed ticket snapshots with each measure also exposed as a double."""
    return snapshots.withColumns(
        {f"{name}_num": F.col(name).cast("double") for name in SNAPSHOT_MEASURES})


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a typed table as Parquet and returns the table read back.

    Later queries then read parsed values straight from the columnar copy,
    where filters on them reach the scan.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
