"""Streaming jobs over a table folder, each in a new checkpoint folder.

The library functions in ``sparkboard.streaming.jobs`` take the input
folder, a file pattern and the checkpoint folders explicitly; these wrappers
stream one table of a folder through them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkboard.jobs import common, raw_exports, tickets
from sparkboard.session import new_work_dir
from sparkboard.sources import exports
from sparkboard.streaming import jobs
from sparkboard.streaming.jobs import StreamFolders


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.read_table(spark, base_dir, "export_files")


def _table(base_dir: str, name: str) -> str:
    """A pattern for the one table, be it a single file or a folder of part files.

    A plain path to a stream's input must be a folder; a pattern may match a file too.
    """
    path = exports.table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_type_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = StreamFolders.under(new_work_dir(spark, "stream_typed_product_lines"))
    return jobs.type_product_lines_stream(spark, _table(base_dir, "product_lines"), _files(spark, base_dir), folders)


def stream_daily_ticket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = StreamFolders.under(new_work_dir(spark, "stream_daily_ticket_totals"))
    return jobs.daily_ticket_totals_stream(spark, _table(base_dir, "ticket_rows"), _files(spark, base_dir), folders)


def stream_branch_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = StreamFolders.under(new_work_dir(spark, "stream_branch_kpis"))
    return jobs.branch_kpis_stream(spark, _table(base_dir, "ticket_rows"), _files(spark, base_dir), folders)


def stream_current_export_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = StreamFolders.under(new_work_dir(spark, "stream_current_export_versions"))
    return jobs.current_versions_stream(spark, _table(base_dir, "export_files"), folders)


# Reference SQL (DuckDB) for the tests: a stream's final result equals the
# batch job over the whole table.
STREAM_TYPE_PRODUCT_LINES_SQL = (
    f"SELECT export_id, row_no, producto, apertura_ts, cantidad_num, precio_num, subtotal_num, total_num "
    f"FROM ({common.TYPED_PRODUCT_LINES_SQL})")
STREAM_DAILY_TICKET_TOTALS_SQL = (
    f"SELECT strftime(apertura_ts, '%Y-%m-%d') AS day, count(*) AS tickets, sum(total_num) AS total_sum "
    f"FROM ({common.TYPED_TICKET_ROWS_SQL}) WHERE apertura_ts IS NOT NULL GROUP BY 1")
STREAM_CURRENT_EXPORT_VERSIONS_SQL = (
    "SELECT file_name, current_export_id, current_modified_at, versions FROM ("
    + raw_exports.CURRENT_EXPORT_VERSIONS_SQL + ")")
STREAM_BRANCH_KPIS_SQL = tickets.KPIS_PER_BRANCH_SQL
