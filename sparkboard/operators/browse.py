"""Browsing: filter values, suggestions, sorted tables and pages.

Pages run as ``TakeOrderedAndProject`` with an offset, so each partition
keeps only offset + size rows. A full sorted export goes through
``sorted_with_positions``, which range-partitions the data, writes it, and
numbers rows from per-partition counts: no step holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset, q
from sparkboard.functions.text import match_key, strip_whitespace
from sparkboard.specs import (DEFAULT_PAGE_SIZE, DEFAULT_SUGGESTIONS, count_or)

FALLBACK_COLUMNS = 8


def select_columns(ds: Dataset, names) -> DataFrame:
    """Projects names resolved ignoring case and padding, in request order.

    Unknown and repeated names are dropped; if none remain, the first eight
    columns are used.
    """
    resolved = ds.resolve_many(names) or ds.columns[:FALLBACK_COLUMNS]
    return ds.df.select(*[q(c) for c in resolved])


def _shown_text(c: Column) -> Column:
    return strip_whitespace(c.cast("string"))


def distinct_values(ds: Dataset, column: str, limit: int = DEFAULT_SUGGESTIONS,
                    search: str | None = None) -> DataFrame:
    """Distinct trimmed, non-blank values in text order: position, value.

    With ``search``, only values whose match key contains the search key.
    """
    n = count_or(limit, DEFAULT_SUGGESTIONS)
    c = ds.resolve(column)
    if c is None:
        raise ValueError(f"unknown column {column!r}")
    df = ds.df
    if search is not None and str(search).strip():
        df = df.where(ds.key(c).contains(match_key(F.lit(str(search)))))
    values = (df.select(_shown_text(q(c)).alias("value"))
              .where(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct())
    top = values.orderBy("value").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy("value"))).select(
        F.col("position").cast("int"), "value")


def facet_values(ds: Dataset, columns, limit: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """Up to ``limit`` distinct values per column: column_name, rank, value.

    One pass: the columns are unpivoted, de-duplicated, and ranked with a
    window whose limit Spark applies before the shuffle.
    """
    n = count_or(limit, DEFAULT_SUGGESTIONS)
    resolved = ds.resolve_many(columns)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _shown_text(q(c)).alias("value"))
        for c in resolved]))
    values = (ds.df.select(pairs.alias("p")).select("p.*")
              .where(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct())
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return (values.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("column_name", F.col("rank").cast("int"), "value"))


def sort_orders(ds: Dataset, sort_by: str | None, sort_dir: str = "asc") -> list[Column]:
    """Sort on one column by logical type, then by row order.

    Numbers and dates put NULLs last both ways; text sorts on its match key,
    so missing and blank text comes first ascending. Anything but 'asc' is
    descending; an unknown column means row order only.
    """
    ascending = str(sort_dir or "").strip().lower() == "asc"
    orders: list[Column] = []
    column = ds.resolve(sort_by)
    if column is not None:
        value = ds.sort_value(column)
        if ds.kind(column) == "text":
            orders.append(value.asc() if ascending else value.desc())
        else:
            orders.append(value.asc_nulls_last() if ascending else value.desc_nulls_last())
    orders.extend(F.col(c).asc() for c in ds.order_by)
    return orders


def table_page(ds: Dataset, columns, sort_by: str | None, sort_dir: str = "desc",
               page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of original values, numbered by absolute position.

    Size and page are at least 1; past the end the page is empty.
    """
    size = count_or(page_size, DEFAULT_PAGE_SIZE)
    number = count_or(page, 1)
    shown = ds.resolve_many(columns) or ds.columns[:FALLBACK_COLUMNS]
    orders = sort_orders(ds, sort_by, sort_dir)
    ordered = ds.df.orderBy(*orders)
    start = (number - 1) * size
    window = ordered.offset(start).limit(size) if start else ordered.limit(size)
    return window.withColumn("position", F.row_number().over(Window.orderBy(*orders)) + F.lit(start)).select(
        F.col("position").cast("bigint"), *[q(c) for c in shown])


def page_count(ds: Dataset, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """total_rows, page_size and total_pages (rounded up, at least 1)."""
    size = count_or(page_size, DEFAULT_PAGE_SIZE)
    return ds.df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.lit(size).cast("int").alias("page_size"),
        F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint"))
        .alias("total_pages"))


def sorted_with_positions(df: DataFrame, orders: list[Column], path: str,
                          partitions: int | None = None) -> DataFrame:
    """Writes ``df`` sorted by ``orders`` to ``path`` and numbers every row.

    The data is range-partitioned and sorted within partitions, so partition
    index then in-partition index is the global order. Each row records both
    when written; positions are then per-partition offsets (one row per
    partition, broadcast) plus the in-partition index.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    staged.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    counts = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = written.join(F.broadcast(offsets), "_part")
    return numbered.withColumn("position", F.col("_offset") + F.col("_index") + 1).drop(
        "_part", "_index", "_offset")
