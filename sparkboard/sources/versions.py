"""Export file versions and the incremental typed product table.

A branch may export the same period again; the later version of a file name
replaces the earlier one. ``current_versions`` finds the current version
of every file name. ``refresh_typed_products`` keeps a typed table that
holds only current versions, converting only versions it has not
converted before.

Layout of a refreshed table folder:

* ``data/batch=<name>/``: the typed rows that one run converted. Every run
  writes a folder of its own, so what a stopped run left is never read.
* ``manifest/run=<n>/``: written after the data of run ``n``. It lists only what
  changed: export versions that became current, with the batch holding their
  rows, and versions that stopped being current. The newest entry of an export
  counts. A run that stopped while writing its manifest is completed by the next.

Rows of superseded versions stay on disk but are no longer part of the table;
removing them is left to the storage's own retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.sources import exports

TYPED_PRODUCT_COLUMNS = ["export_id", "row_no", "producto", "apertura_ts", "cantidad_num",
                         "precio_num", "subtotal_num", "total_num"]
DATA_SCHEMA = ("export_id bigint, row_no int, producto string, apertura_ts timestamp_ntz, cantidad_num double, "
               "precio_num double, subtotal_num double, total_num double")
MANIFEST_SCHEMA = ("export_id bigint, modified_at timestamp_ntz, size_bytes bigint, is_current boolean, "
                   "batch string, run int")


def current_versions(export_files: DataFrame) -> DataFrame:
    """Per file name: the current version (latest modified_at, then larger id),
    its time and size, the version count and the superseded ids."""
    latest = F.max(F.struct("modified_at", "export_id", "size_bytes"))
    grouped = export_files.groupBy("file_name").agg(
        latest.alias("cur"), F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_list("export_id")).alias("ids"))
    return grouped.select(
        "file_name", F.col("cur.export_id").alias("current_export_id"),
        F.col("cur.modified_at").alias("current_modified_at"),
        F.col("cur.size_bytes").alias("current_size_bytes"), "versions",
        F.array_remove("ids", F.col("cur.export_id")).alias("superseded_ids"))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``; no rows where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], schema)


def _listed(manifest: DataFrame) -> DataFrame:
    """The export versions in the table, each with the batch that holds its rows."""
    newest = F.max(F.struct("run", "is_current", "modified_at", "size_bytes", "batch")).alias("newest")
    return (manifest.groupBy("export_id").agg(newest).where("newest.is_current")
            .select("export_id", "newest.modified_at", "newest.size_bytes", "newest.batch"))


def latest_run(spark: SparkSession, table_dir: str) -> int:
    """The number of the last run that changed the table; 0 before the first."""
    return read_written(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA).agg(F.max("run")).first()[0] or 0


def read_refreshed(spark: SparkSession, table_dir: str, schema: str = DATA_SCHEMA) -> DataFrame:
    """The table as of the latest run: rows of its current versions."""
    listed = _listed(read_written(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA))
    data = read_written(spark, f"{table_dir}/data", f"{schema}, batch string")
    return data.join(listed, ["export_id", "batch"], "left_semi").select(*[c for c in data.columns if c != "batch"])


def refresh_exports(export_files: DataFrame, table_dir: str, convert: Callable[[DataFrame], DataFrame],
                    schema: str) -> DataFrame:
    """Brings the table in ``table_dir`` up to the current versions of ``export_files`` and returns it.

    ``convert`` gets the export ids whose version, time and size no earlier run has
    recorded, and returns their rows in ``schema``. A run with nothing new writes nothing.
    """
    spark = export_files.sparkSession
    current = current_versions(export_files).select(
        F.col("current_export_id").alias("export_id"), F.col("current_modified_at").alias("modified_at"),
        F.col("current_size_bytes").alias("size_bytes"))
    listed = _listed(read_written(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA))
    same = [current[c].eqNullSafe(listed[c]) for c in ("export_id", "modified_at", "size_bytes")]
    todo = current.join(listed, same, "left_anti")
    gone = listed.join(current, "export_id", "left_anti")
    batch = f"b{uuid.uuid4().hex}"
    changes = (todo.withColumns({"is_current": F.lit(True), "batch": F.lit(batch)})
               .unionByName(gone.withColumn("is_current", F.lit(False))))
    if not changes.isEmpty():
        convert(todo.select("export_id")).write.parquet(f"{table_dir}/data/batch={batch}")
        run = latest_run(spark, table_dir) + 1
        changes.write.mode("append").parquet(f"{table_dir}/manifest/run={run}")
    return read_refreshed(spark, table_dir, schema)


def refresh_typed_products(spark: SparkSession, product_lines: DataFrame, export_files: DataFrame,
                           table_dir: str) -> DataFrame:
    """Brings the typed product table in ``table_dir`` up to date and returns it."""
    def convert(todo: DataFrame) -> DataFrame:
        lines = product_lines.join(todo, "export_id", "left_semi")
        return exports.typed_product_lines(lines, export_files).select(*TYPED_PRODUCT_COLUMNS)

    return refresh_exports(export_files.where(F.col("source_kind") == "productos"), table_dir, convert, DATA_SCHEMA)
