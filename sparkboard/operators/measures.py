"""KPIs and chart series.

Every chart is a one-key ``groupBy`` (partial and final hash aggregate) and a
top-k that Spark runs as ``TakeOrderedAndProject``: each partition keeps its
best k rows and only those meet in the final merge, so no global sort is
needed. Only the at most 200 kept rows are then numbered.

Sums of ordinary amounts are exact (see ``exact_sum_sql``), so a total does not
depend on how the data happens to be partitioned. Sums, means, minima and maxima
need a number column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.functions.dates import date_bucket
from sparkboard.functions.numbers import exact_mean, exact_sum
from sparkboard.specs import (AGGREGATIONS, DEFAULT_POINTS, DEFAULT_TOP_N,
                              count_or)


def number_sql(ds: Dataset, column: str | None, aggregation: str) -> str:
    """SQL text of a measure's value; an error unless the column is a known number column."""
    resolved = ds.resolve(column)
    if resolved is None:
        raise ValueError(f"unknown column {column!r}")
    if ds.kind(resolved) != "number":
        raise ValueError(f"{aggregation} needs a number column, {resolved!r} is {ds.kind(resolved)}")
    return ds.num_sql(resolved)


def aggregate(value: str | None, aggregation: str) -> Column:
    """One of count, sum, avg, min or max; count counts rows, NULLs included."""
    name = str(aggregation or "").strip().lower()
    if name not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {aggregation!r}")
    if name == "count":
        return F.count(F.lit(1))
    if value is None:
        raise ValueError(f"{name} needs a column")
    if name == "sum":
        return exact_sum(value)
    if name == "avg":
        return exact_mean(value)
    if name == "min":
        return F.expr(f"min({value})")
    return F.expr(f"max({value})")


def kpi_value(ds: Dataset, column: str | None, aggregation: str) -> Column:
    name = str(aggregation or "").strip().lower()
    if name == "count":
        return aggregate(None, name)
    return aggregate(number_sql(ds, column, name), name)


def kpi_batch(ds: Dataset, kpis) -> DataFrame:
    """All KPIs in one global aggregate: one scan, one row, also on no rows."""
    return ds.df.agg(*[kpi_value(ds, k.column, k.aggregation).alias(k.id) for k in kpis])


def _numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position`` 1..n to an already limited, small result."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def category_values(ds: Dataset, x_column: str, y_column: str | None,
                    aggregation: str = "sum") -> DataFrame:
    """``label, value`` per category label of ``x_column`` (all groups)."""
    x = ds.resolve(x_column)
    if x is None:
        raise ValueError(f"unknown column {x_column!r}")
    name = str(aggregation or "").strip().lower()
    y = None if name == "count" else number_sql(ds, y_column, name)
    value = aggregate(y, name)
    return ds.df.groupBy(ds.label(x).alias("label")).agg(value.alias("value"))


def top_categories(ds: Dataset, x_column: str, y_column: str | None,
                   aggregation: str = "sum", top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top N labels by value, NULL values last, ties by label: position, label, value."""
    n = count_or(top_n, DEFAULT_TOP_N)
    order = (F.col("value").desc_nulls_last(), F.col("label").asc())
    top = category_values(ds, x_column, y_column, aggregation).orderBy(*order).limit(n)
    return _numbered(top, *order).select(
        F.col("position").cast("int"), "label", "value")


def composition(ds: Dataset, x_column: str, y_column: str | None,
                aggregation: str = "count", top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top N slices with each one's share of the shown total (no 'others')."""
    top = top_categories(ds, x_column, y_column, aggregation, top_n)
    shown = F.sum("value").over(Window.partitionBy())
    return top.withColumn("share", F.try_divide(F.col("value").cast("double"), shown.cast("double")))


def time_series(ds: Dataset, date_column: str, y_column: str | None,
                aggregation: str = "sum", granularity: str = "day") -> DataFrame:
    """``label, value, lines`` per date bucket, ascending; NULL dates dropped."""
    d = ds.resolve(date_column)
    if d is None or ds.kind(d) != "date":
        raise ValueError(f"{date_column!r} is not a date column")
    name = str(aggregation or "").strip().lower()
    y = None if name == "count" else number_sql(ds, y_column, name)
    ts = ds.ts(d)
    value = aggregate(y, name)
    return (ds.df.where(ts.isNotNull())
            .groupBy(date_bucket(ts, granularity).alias("label"))
            .agg(value.alias("value"), F.count(F.lit(1)).alias("lines"))
            .orderBy("label"))


def scatter_points(ds: Dataset, x_column: str, y_column: str,
                   limit: int = DEFAULT_POINTS) -> DataFrame:
    """The first N (x, y) pairs in row order with both values present.

    A plain limit in file order, not a sample.
    """
    n = count_or(limit, DEFAULT_POINTS)
    x, y = ds.resolve(x_column), ds.resolve(y_column)
    if x is None or y is None:
        raise ValueError("scatter needs two known columns")
    order = [F.col(c).asc() for c in ds.order_by]
    points = (ds.df.select(*ds.order_by, ds.num(x).alias("x"), ds.num(y).alias("y"))
              .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    top = points.orderBy(*order).limit(n)
    return _numbered(top, *order).select(F.col("position").cast("int"), "x", "y")
