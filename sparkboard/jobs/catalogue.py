"""The product catalogue, repaired texts and the daily rollup of product sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.text import trim_spaces
from sparkboard.jobs import common
from sparkboard.operators import catalogue, rollup
from sparkboard.session import new_work_dir
from sparkboard.sources import exports, raw_text

NAME_COLUMNS = {"product_lines": ["producto", "grupo", "clasificacion", "mesero"], "ticket_rows": ["empresa"]}


def build_product_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per product; all product lines are written next to it with missing groups and classes filled."""
    lines, files = [exports.read_table(spark, base_dir, t) for t in ("product_lines", "export_files")]
    folder = new_work_dir(spark, "product_catalogue")
    entries = exports.materialize(catalogue.product_catalogue(exports.typed_product_lines(lines, files)), f"{folder}/products")
    exports.write_table(catalogue.fill_labels(lines, entries), f"{folder}/filled_lines")
    return entries


def repair_lost_accents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The damaged names of all exports and their repairs; the raw cells are written with the repairs in place."""
    files = exports.read_table(spark, base_dir, "export_files")
    split = raw_text.split_lines(exports.read_table(spark, base_dir, "export_text"), files)
    names = raw_text.normalize_headers(files).select("export_id", "position", "column_name")
    folder = new_work_dir(spark, "repaired_cells")
    raw = exports.materialize(split.cells.where("line_no > 1").join(names, ["export_id", "position"]), f"{folder}/as_exported")

    cells = raw.select(F.lower("column_name").alias("column_name"), "cell").where(
        F.col("column_name").isin([c for columns in NAME_COLUMNS.values() for c in columns]))
    for table, columns in NAME_COLUMNS.items():
        named = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns]))
        cells = cells.unionByName(exports.read_table(spark, base_dir, table).select(named))
    texts = cells.select("column_name", trim_spaces(F.col("cell")).alias("text"), F.lit(1).alias("cells")).where("text <> ''")
    repairs = exports.materialize(catalogue.repaired_texts(texts), f"{folder}/repairs")
    exports.write_table(catalogue.repair_cells(raw, repairs), f"{folder}/repaired")
    return repairs.select("column_name", "damaged", "cells", "candidates", "repaired")


def refresh_product_rollup(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refreshes the daily product rollup in ``table_dir`` (a new folder if not given)."""
    lines, files = [exports.read_table(spark, base_dir, t) for t in ("product_lines", "export_files")]
    return rollup.refresh_rollup(lines, files, table_dir or new_work_dir(spark, "product_rollup"))


def _most_frequent_sql(column: str) -> str:
    return (f"(SELECT k, {column} AS {column} FROM (SELECT k, {column}, count(*) AS n FROM l WHERE {column} <> '' GROUP BY 1, 2) "
            f"QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, {column}) = 1)")


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
BUILD_PRODUCT_CATALOGUE_SQL = (
    f"WITH l AS (SELECT {common.sql_match_key('producto')} AS k, "
    + ", ".join(f"{common.sql_trim_spaces(f'coalesce({c}, {chr(39) * 2})')} AS {c}" for c in catalogue.LABELS)
    + f", apertura_ts FROM ({common.TYPED_PRODUCT_LINES_SQL}) WHERE k <> '') "
    "SELECT l.k AS match_key, any_value(p.producto) AS producto, any_value(g.grupo) AS grupo, any_value(c.clasificacion) AS clasificacion, "
    "count(*) AS lines, count(*) FILTER (WHERE l.grupo = '' AND g.grupo IS NOT NULL) AS grupo_filled, "
    "count(*) FILTER (WHERE l.clasificacion = '' AND c.clasificacion IS NOT NULL) AS clasificacion_filled, "
    "min(apertura_ts) AS first_sold, max(apertura_ts) AS last_sold "
    f"FROM l LEFT JOIN {_most_frequent_sql('producto')} p ON l.k = p.k LEFT JOIN {_most_frequent_sql('grupo')} g ON l.k = g.k "
    f"LEFT JOIN {_most_frequent_sql('clasificacion')} c ON l.k = c.k GROUP BY 1")
REFRESH_PRODUCT_ROLLUP_SQL = (
    f"SELECT apertura_ts::DATE AS day, {', '.join(f'{common.sql_label(c)} AS {c}' for c in catalogue.LABELS)}, count(*) AS lines, "
    "count(precio_num) AS prices, sum(cantidad_num) AS cantidad_sum, sum(precio_num) AS precio_sum, sum(subtotal_num) AS subtotal_sum, "
    "sum(total_num) AS total_sum, min(total_num) AS total_min, max(total_num) AS total_max "
    f"FROM ({common.TYPED_PRODUCT_LINES_SQL}) WHERE export_id IN "
    "(SELECT arg_max(export_id, (modified_at, export_id)) FROM export_files GROUP BY file_name) GROUP BY 1, 2, 3, 4")
