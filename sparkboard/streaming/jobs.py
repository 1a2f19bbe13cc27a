"""Incremental versions of the typing and KPI jobs on Structured Streaming.

Every job reads its input folder as a file stream, keeps its progress in a
checkpoint folder and runs with an ``availableNow`` trigger: it processes
whatever has arrived since the last run and stops. Running it again after
more files arrive, or after a failure, resumes from the checkpoint without
losing or repeating input.

No watermark is set: lines may arrive for any earlier day, and no day or
branch is ever closed. State holds one row per day, branch or file name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.dates import date_bucket
from sparkboard.functions.numbers import exact_sum
from sparkboard.functions.text import match_key
from sparkboard.sources import exports
from sparkboard.sources.versions import TYPED_PRODUCT_COLUMNS
from sparkboard.streaming.sinks import latest_rows, read_stream, run_until_caught_up, upsert_batches


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str

    @staticmethod
    def under(root: str) -> "StreamFolders":
        return StreamFolders(f"{root}/checkpoint", f"{root}/output")


def type_product_lines_stream(spark: SparkSession, lines_folder: str, export_files: DataFrame,
                              folders: StreamFolders, file_glob: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends typed product lines to a Parquet table as export lines arrive.

    The file sink commits each batch exactly once through its own log, so
    the table holds every input row once, repeated input rows included.
    """
    stream = read_stream(spark, lines_folder, file_glob, max_files_per_trigger)
    typed = exports.typed_product_lines(stream, export_files).select(*TYPED_PRODUCT_COLUMNS)
    query = (typed.writeStream.format("parquet").option("path", folders.output)
             .option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(folders.output)


def _upsert(aggregated: DataFrame, folders: StreamFolders) -> None:
    query = (aggregated.writeStream.outputMode("update").foreachBatch(upsert_batches(folders.output))
             .option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)


DAILY_SCHEMA = "day string, tickets bigint, total_sum double"


def daily_ticket_totals_stream(spark: SparkSession, rows_folder: str, export_files: DataFrame,
                               folders: StreamFolders, file_glob: str = "*.parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day ticket counts and totals, updated as ticket lines stream in."""
    stream = exports.typed_ticket_rows(read_stream(spark, rows_folder, file_glob, max_files_per_trigger), export_files)
    daily = (stream.where(F.col("apertura_ts").isNotNull())
             .groupBy(date_bucket(F.col("apertura_ts"), "day").alias("day"))
             .agg(F.count(F.lit(1)).alias("tickets"),
                  exact_sum("total_num").alias("total_sum")))
    _upsert(daily, folders)
    latest = latest_rows(spark, folders.output, ["day"], ["tickets", "total_sum"], DAILY_SCHEMA)
    return latest.select("day", "tickets", "total_sum")


def branch_kpis_stream(spark: SparkSession, rows_folder: str, export_files: DataFrame,
                       folders: StreamFolders, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-branch ticket KPI cards, updated as ticket lines stream in."""
    stream = exports.typed_ticket_rows(read_stream(spark, rows_folder, file_glob, max_files_per_trigger), export_files)
    kpis = stream.groupBy(match_key(F.col("empresa")).alias("match_key")).agg(
        F.count(F.lit(1)).alias("tickets"), exact_sum("total_num").alias("total"),
        F.count("total_num").alias("totals"), exact_sum("personas_num").alias("personas"),
        exact_sum("totalarticulos_num").alias("articulos"))
    _upsert(kpis, folders)
    values = ["tickets", "total", "totals", "personas", "articulos"]
    latest = latest_rows(spark, folders.output, ["match_key"], values,
                         "match_key string, tickets bigint, total double, totals bigint, "
                         "personas double, articulos double")
    return latest.select(
        "match_key", "tickets", F.col("total").alias("total_sum"),
        F.try_divide("total", "totals").alias("total_avg"),
        F.col("personas").alias("personas_sum"),
        F.col("articulos").alias("articulos_sum"))


def current_versions_stream(spark: SparkSession, files_folder: str, folders: StreamFolders,
                            file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The current version of each file name, upserted as catalogue entries arrive."""
    stream = read_stream(spark, files_folder, file_glob, max_files_per_trigger)
    current = stream.groupBy("file_name").agg(
        F.max(F.struct("modified_at", "export_id")).alias("cur"), F.count(F.lit(1)).alias("versions"))
    _upsert(current, folders)
    latest = latest_rows(spark, folders.output, ["file_name"], ["cur", "versions"],
                         "file_name string, cur struct<modified_at:timestamp_ntz,export_id:bigint>, "
                         "versions bigint")
    return latest.select("file_name", F.col("cur.export_id").alias("current_export_id"),
                         F.col("cur.modified_at").alias("current_modified_at"), "versions")
