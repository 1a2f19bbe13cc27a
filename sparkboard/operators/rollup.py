"""A daily rollup of product sales that is corrected when files are exported again.

Sums can lose a replaced export's lines by subtraction, smallest and largest
totals can't. So the rollup is kept in two layers: each export's own daily
figures, added when its version becomes current, and the table that dashboards
read, merged from the figures of all current versions. Lines are read once, when
their export is new or changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkboard.functions.text import category_label
from sparkboard.sources import exports, versions

KEYS = ["day", "producto", "grupo", "clasificacion"]
COUNTS = ["lines", "prices"]
SUMS = ["cantidad_sum", "precio_sum", "subtotal_sum", "total_sum"]
ROLLUP_SCHEMA = ("day date, producto string, grupo string, clasificacion string, lines bigint, prices bigint, "
                 + ", ".join(f"{c} double" for c in [*SUMS, "total_min", "total_max"]))
MERGED_SCHEMA = "run int, batch string"


def export_figures(typed: DataFrame) -> DataFrame:
    """Each export's figures per day and labels; lines without a parsed time have a null day."""
    labelled = typed.withColumns({"day": F.to_date("apertura_ts"), **{c: category_label(F.col(c)) for c in KEYS[1:]}})
    return labelled.groupBy("export_id", *KEYS).agg(
        F.count("*").alias("lines"), F.count("precio_num").alias("prices"),
        *[F.sum(c.replace("_sum", "_num")).alias(c) for c in SUMS],
        F.min("total_num").alias("total_min"), F.max("total_num").alias("total_max"))


def merge_figures(figures: DataFrame) -> DataFrame:
    """The figures of all exports together."""
    return figures.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS + SUMS],
                                      F.min("total_min").alias("total_min"), F.max("total_max").alias("total_max"))


def refresh_rollup(product_lines: DataFrame, export_files: DataFrame, table_dir: str) -> DataFrame:
    """Brings the rollup in ``table_dir`` up to the current file versions and returns it.

    The merged table gets a folder of its own per run and counts once it is listed
    in ``merged``, so a run that stopped anywhere is completed by the next one.
    """
    spark = product_lines.sparkSession

    def convert(todo: DataFrame) -> DataFrame:
        return export_figures(exports.typed_product_lines(product_lines.join(todo, "export_id", "left_semi"), export_files))

    figures = versions.refresh_exports(export_files, table_dir, convert, f"export_id bigint, {ROLLUP_SCHEMA}")
    run = versions.latest_run(spark, table_dir)
    merged = versions.read_written(spark, f"{table_dir}/merged", MERGED_SCHEMA).where(F.col("run") == run).first()
    batch = merged.batch if merged else f"b{uuid.uuid4().hex}"
    if not merged:
        merge_figures(figures).write.parquet(f"{table_dir}/rollup/{batch}")
        spark.createDataFrame([(run, batch)], MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/merged")
    return spark.read.schema(ROLLUP_SCHEMA).parquet(f"{table_dir}/rollup/{batch}")
