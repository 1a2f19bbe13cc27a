"""Jobs over raw export files and the file catalogue.

Raw files (``loaded = false``) are kept as physical lines in
``export_text``; these jobs split, name, vote and convert them, and track
which version of each file name is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.jobs import common
from sparkboard.session import new_work_dir
from sparkboard.sources import exports, raw_text, versions


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.read_table(spark, base_dir, "export_files")


def _split(spark: SparkSession, base_dir: str) -> raw_text.SplitLines:
    text = exports.read_table(spark, base_dir, "export_text")
    return raw_text.split_lines(text, _files(spark, base_dir))


def normalize_export_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, unique column names for every file's raw header cells."""
    return raw_text.normalize_headers(_files(spark, base_dir))


def split_raw_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the header and of every well-formed data line of raw files."""
    return _split(spark, base_dir).cells


def split_raw_export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of raw files whose cell count differs from their header's."""
    return _split(spark, base_dir).quarantine


def infer_export_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, number or text per raw file column, voted over all data lines."""
    return raw_text.vote_column_types(_split(spark, base_dir), _files(spark, base_dir))


def convert_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw data cell typed, written as a table partitioned by export_id."""
    files = _files(spark, base_dir)
    split = _split(spark, base_dir)
    types = raw_text.vote_column_types(split, files)
    cells = raw_text.convert_cells(split, types, files)
    path = new_work_dir(spark, "converted_exports")
    # Each export's cells are brought together first, so that its folder holds few files; very large exports stay divided.
    cells.hint("rebalance", "export_id").write.mode("errorifexists").partitionBy("export_id").parquet(path)
    written = spark.read.parquet(path)
    return written.select("export_id", "line_no", "column_name", "logical_type", "raw_value",
                          "number_value", "date_value")


def load_all_product_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product line, split or still raw, typed and written as one table.

    The table keeps all original texts. Raw lines that don't fit their header are
    written next to it, as the table's ``malformed`` folder.
    """
    files = _files(spark, base_dir)
    of_products = files.where("source_kind = 'productos'").select("export_id")
    text = exports.read_table(spark, base_dir, "export_text").join(of_products, "export_id", "left_semi")
    split = raw_text.split_lines(text, files)
    raw = raw_text.wide_lines(split, files, exports.PRODUCT_TEXT_COLUMNS)
    lines = exports.read_table(spark, base_dir, "product_lines").unionByName(raw)
    folder = new_work_dir(spark, "all_product_lines")
    exports.write_table(split.quarantine, f"{folder}/malformed")
    typed = exports.materialize(exports.typed_product_lines(lines, files), f"{folder}/lines")
    return typed.select("export_id", "row_no", "producto", "grupo", "clasificacion", "mesero", "apertura_ts",
                        *[f"{c}_num" for c in exports.PRODUCT_AMOUNTS])


def infer_csv_physical_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_text.physical_types(_split(spark, base_dir), _files(spark, base_dir))


def current_export_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.current_versions(_files(spark, base_dir))


def refresh_current_product_lines(spark: SparkSession, base_dir: str,
                                  table_dir: str | None = None) -> DataFrame:
    """Refreshes the typed product table in ``table_dir`` (a new folder if not given)."""
    target = table_dir or new_work_dir(spark, "current_product_lines")
    lines = exports.read_table(spark, base_dir, "product_lines")
    return versions.refresh_typed_products(spark, lines, _files(spark, base_dir), target)


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
CURRENT_EXPORT_VERSIONS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, export_id DESC) AS rk, "
    "count(*) OVER (PARTITION BY file_name) AS versions FROM export_files) "
    "SELECT c.file_name, c.export_id AS current_export_id, c.modified_at AS current_modified_at, "
    "c.size_bytes AS current_size_bytes, c.versions, "
    "coalesce((SELECT list(o.export_id ORDER BY o.export_id) FROM export_files o WHERE o.file_name = c.file_name "
    "AND o.export_id <> c.export_id), []) AS superseded_ids FROM r c WHERE rk = 1")
REFRESH_CURRENT_PRODUCT_LINES_SQL = (
    f"WITH t AS ({common.TYPED_PRODUCT_LINES_SQL}), cur AS (SELECT export_id FROM (SELECT export_id, "
    "row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, export_id DESC) AS rk FROM export_files "
    "WHERE source_kind = 'productos') WHERE rk = 1) "
    "SELECT export_id, row_no, producto, apertura_ts, cantidad_num, precio_num, subtotal_num, total_num FROM t "
    "WHERE export_id IN (SELECT export_id FROM cur)")
