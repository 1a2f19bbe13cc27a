"""Reading tables and cutting lineage for the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.session import new_work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """``frame`` written to the shared work folder and read back, so lost executors cost no recomputation.

    With ``free_shuffles``, Spark deletes the shuffle files behind it once it is written.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def saved_by(frame: DataFrame, job: str, key: str) -> DataFrame:
    """``frame`` written in buckets of ``key`` and read back: joins on it shuffle only the other side."""
    spark = frame.sparkSession
    name = f"{job}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.format("parquet").bucketBy(buckets, key).option("path", new_work_dir(spark, job)).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # The files stay; only the name goes.
    return rows


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of the key's text falls in ``fold``; false for a null key."""
    remainder = F.crc32(key.cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))
