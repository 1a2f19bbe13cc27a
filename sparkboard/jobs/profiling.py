"""Profiling jobs over the split export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.text import category_label
from sparkboard.jobs import common
from sparkboard.operators import profile
from sparkboard.session import new_work_dir
from sparkboard.sources import exports, versions


def _product_lines_with_order(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = exports.read_table(spark, base_dir, "product_lines")
    files = exports.file_settings(exports.read_table(spark, base_dir, "export_files"))
    return lines.join(files, "export_id", "left")


def profile_product_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote every text column of the product lines over all rows."""
    df = _product_lines_with_order(spark, base_dir)
    return profile.profile_text_columns(df, exports.PRODUCT_TEXT_COLUMNS, "coalesce(`dayfirst`, true)")


def distinct_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values, by first appearance, of the text-voted product columns with at most 20.

    Columns that a sketch shows to be far larger are left out before any value is grouped.
    """
    df = _product_lines_with_order(spark, base_dir)
    types = profile.profile_text_columns(df, exports.PRODUCT_TEXT_COLUMNS, "coalesce(`dayfirst`, true)")
    text_columns = [r["column_name"] for r in types.where(F.col("logical_type") == "text").collect()]
    sizes = profile.sketched_cardinality(profile.column_sketches(df, text_columns, "export_id"), text_columns) if text_columns else types.limit(0)
    large = {r["column_name"] for r in sizes.collect() if r["distinct_estimate"] > 2 * profile.PREVIEW_LIMIT}
    ordered = [c for c in exports.PRODUCT_TEXT_COLUMNS if c in text_columns and c not in large]
    return profile.distinct_preview(df, ordered, ["export_id", "row_no"])


def approx_column_cardinality(spark: SparkSession, base_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Estimated distinct values of every text column of both split tables.

    Each export's sketches are stored in ``sketch_dir`` (a new folder if not given),
    so a later run with the same folder reads only the lines of new exports.
    """
    folder = sketch_dir or new_work_dir(spark, "column_sketches")
    parts = []
    for table, columns in (("product_lines", exports.PRODUCT_TEXT_COLUMNS),
                           ("ticket_rows", exports.TICKET_TEXT_COLUMNS)):
        schema = "export_id bigint, " + ", ".join(f"{c} binary" for c in columns)
        known = versions.read_written(spark, f"{folder}/{table}", schema).select("export_id")
        new = exports.read_table(spark, base_dir, table).join(known, "export_id", "left_anti")
        profile.column_sketches(new, columns, "export_id").write.mode("append").parquet(f"{folder}/{table}")
        stored = versions.read_written(spark, f"{folder}/{table}", schema)
        parts.append(profile.sketched_cardinality(stored, columns).select(F.lit(table).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent product labels, estimated in bounded memory."""
    lines = exports.read_table(spark, base_dir, "product_lines")
    return profile.frequent_labels(lines.select(category_label(F.col("producto")).alias("label")), 10)


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
def _profile_sql() -> str:
    cells = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS raw, coalesce(f.dayfirst, true) AS dayfirst "
        f"FROM product_lines l LEFT JOIN export_files f ON l.export_id = f.export_id"
        for c in exports.PRODUCT_TEXT_COLUMNS)
    filled = "(raw IS NOT NULL AND raw <> '' AND raw <> ' ')"
    votes = (f"SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE {filled}) AS non_empty, "
             f"count(*) FILTER (WHERE {filled} AND {common.sql_timestamp('raw', 'dayfirst')} IS NOT NULL) AS dates, "
             f"count(*) FILTER (WHERE {filled} AND {common.sql_guessed_number('raw')} IS NOT NULL) AS numbers "
             f"FROM ({cells}) GROUP BY 1")
    return (f"WITH v AS ({votes}), s AS (SELECT column_name, rows, non_empty, "
            f"CASE WHEN non_empty > 0 THEN dates / non_empty END AS date_share, "
            f"CASE WHEN non_empty > 0 THEN numbers / non_empty END AS number_share FROM v) "
            f"SELECT column_name, rows, non_empty, date_share, number_share, CASE WHEN date_share >= 0.6 THEN 'date' "
            f"WHEN number_share >= 0.6 THEN 'number' ELSE 'text' END AS logical_type FROM s")


PROFILE_PRODUCT_COLUMNS_SQL = _profile_sql()
DISTINCT_PREVIEW_SQL = (
    f"WITH p AS ({PROFILE_PRODUCT_COLUMNS_SQL}), cells AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, export_id, row_no "
                         f"FROM product_lines" for c in exports.PRODUCT_TEXT_COLUMNS)
    + "), firsts AS (SELECT column_name, value, min(row(export_id, row_no)) AS first_at FROM cells "
      "WHERE value IS NOT NULL AND value <> '' AND value <> ' ' "
      "AND column_name IN (SELECT column_name FROM p WHERE logical_type = 'text') GROUP BY 1, 2), "
      "small AS (SELECT column_name FROM firsts GROUP BY 1 HAVING count(*) <= 20) "
      "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_at) AS INTEGER) "
      "AS first_seen FROM firsts WHERE column_name IN (SELECT column_name FROM small)")
