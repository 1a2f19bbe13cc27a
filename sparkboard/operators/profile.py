"""Column profiling: type votes, previews, cardinality and frequent values.

All profiles run over every row, not a sample: each is one aggregate over
the table (or its unpivoted cells), partially aggregated before any shuffle.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkboard.dataset import q
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_guessed
from sparkboard.functions.text import is_empty_cell, strip_whitespace

VOTE_THRESHOLD = 0.6
PREVIEW_LIMIT = 20


def _vote_type(date_share: Column, number_share: Column) -> Column:
    return (F.when(date_share >= VOTE_THRESHOLD, F.lit("date"))
            .when(number_share >= VOTE_THRESHOLD, F.lit("number")).otherwise(F.lit("text")))


def profile_text_columns(df: DataFrame, columns: list[str], dayfirst_sql: str = "true") -> DataFrame:
    """Per column: rows, non-empty cells, date and number shares, voted type.

    The columns are unpivoted into (column, cell) pairs and equal cells are counted
    before any is parsed, so each distinct text is parsed once however often it
    occurs. Empty means NULL, '' or one space.
    """
    spark = df.sparkSession
    cells = df.select(F.expr(dayfirst_sql).alias("dayfirst"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("raw")) for c in columns])).alias("c"))
    cells = cells.select("c.column_name", "c.raw", "dayfirst", F.lit(True).alias("real"))
    # one empty entry per column, so an empty table still gets a row per column
    blanks = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("raw"),
        F.lit(None).cast("boolean").alias("dayfirst"), F.lit(False).alias("real")) for c in columns])))
    filled = F.col("real") & ~is_empty_cell(F.col("raw"))
    texts = cells.unionByName(blanks).groupBy("column_name", "raw", "dayfirst", "real").agg(F.count("*").alias("n"))

    def cells_that(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = texts.groupBy("column_name").agg(
        cells_that(F.col("real")).alias("rows"),
        cells_that(filled).alias("non_empty"),
        cells_that(filled & parse_timestamp("`raw`", "`dayfirst`").isNotNull()).alias("dates"),
        cells_that(filled & parse_number_guessed("`raw`").isNotNull()).alias("numbers"))
    date_share = F.when(F.col("non_empty") > 0, F.col("dates") / F.col("non_empty"))
    number_share = F.when(F.col("non_empty") > 0, F.col("numbers") / F.col("non_empty"))
    return counts.select("column_name", "rows", "non_empty", date_share.alias("date_share"),
                         number_share.alias("number_share"),
                         _vote_type(date_share, number_share).alias("logical_type"))


def distinct_preview(df: DataFrame, columns: list[str], order_by: list[str],
                     limit: int = PREVIEW_LIMIT) -> DataFrame:
    """Distinct non-empty values of small-domain columns, in order of first appearance.

    Values are taken as written. A column with more than ``limit`` distinct
    values gives no rows. Per-column counts are an aggregate over the
    distinct pairs, so only small columns reach the ranking window.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, first_seen int")
    order = F.struct(*[F.col(c) for c in order_by])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value"))
                                for c in columns]))
    pairs = (df.select(order.alias("at"), cells.alias("c")).select("at", "c.*")
             .where(~is_empty_cell(F.col("value")))
             .groupBy("column_name", "value").agg(F.min("at").alias("first_at")))
    small = pairs.groupBy("column_name").count().where(F.col("count") <= limit).select("column_name")
    kept = pairs.join(F.broadcast(small), "column_name", "left_semi")
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("first_at"))
    return kept.select("column_name", "value", rank.cast("int").alias("first_seen"))


#: Sketches of 2^14 registers: a standard error of 0.8%, and exact counts for small columns.
SKETCH_BITS = 14


def column_sketches(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """One row per value of ``by``, with a mergeable sketch of each column's distinct trimmed, non-blank values."""
    values = [F.nullif(strip_whitespace(q(c).cast("string")), F.lit("")) for c in columns]
    return df.groupBy(by).agg(*[F.hll_sketch_agg(v, SKETCH_BITS).alias(c) for v, c in zip(values, columns)])


def sketched_cardinality(sketches: DataFrame, columns: list[str]) -> DataFrame:
    """Estimated distinct values per column over all ``sketches``."""
    merged = sketches.agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in columns])
    return merged.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("distinct_estimate")) for c in columns])))


# Counters kept per partition by the frequent-items summary; with k counters
# an estimate is at most N / (k + 1) below the true count.
SUMMARY_COUNTERS = 2000


def _summaries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["label"].value_counts(), fill_value=0)
            if len(counts) > counters:
                floor = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > floor] - floor
        yield pd.DataFrame({"label": counts.index.astype(str), "estimate": counts.values.astype("int64")})
    return summarize


def frequent_labels(labels: DataFrame, top: int = 10, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """Approximate top labels by row count in bounded memory.

    Each partition keeps a Misra-Gries summary of ``counters`` labels (a
    pandas step over Arrow batches); the summaries are merged by a Spark
    aggregation. Estimates never exceed the true count and fall short of it
    by at most N / (counters + 1).
    """
    summaries = labels.select(F.col("label").cast("string").alias("label")).mapInPandas(
        _summaries(counters), "label string, estimate bigint")
    merged = summaries.groupBy("label").agg(F.sum("estimate").alias("estimate"))
    order = (F.col("estimate").desc(), F.col("label").asc())
    best = merged.orderBy(*order).limit(top)
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        F.col("position").cast("int"), "label", "estimate")
