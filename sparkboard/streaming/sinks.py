"""Streaming sources and an idempotent upsert sink.

Aggregations run in ``update`` mode: each micro-batch emits the keys whose
values changed. ``upsert_batches`` writes those rows to
``<dir>/_batch=<id>``, overwriting that one folder, so a batch replayed after
a failure replaces its own earlier attempt instead of adding to it.
``latest_rows`` reads the current value of every key: the row from the
highest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` (or a pattern of folders and files) matching ``file_glob``, read as a stream.

    The schema is taken from the files present now; files that arrive later
    must share it.
    """
    reader = spark.read.option("pathGlobFilter", file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)


def upsert_batches(updates_dir: str):
    """A ``foreachBatch`` function writing each batch's changed rows idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/_batch={batch_id}")
    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def latest_rows(spark: SparkSession, updates_dir: str, keys: list[str], values: list[str],
                schema: str) -> DataFrame:
    """The latest upserted row of every key, or no rows before the first batch."""
    if not _exists(spark, updates_dir):
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
