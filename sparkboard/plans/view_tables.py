"""The detail tables behind saved views, written once and read page by page.

Each source's rows are tagged with the views that select them, dealt into ranges
of their order, and written view by view in each range. A row travels once for each
column that views sort by, not for each view. A small index says where each view's rows
begin in each range, so a row's position follows from its place in the file order
without sorting a view in one task, and a page deep in a view reads only the rows
it shows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.plans.saved_views import SavedView, view_plans

PAGE_ROWS = 100
RANGE_BITS = 33
TIME_COLUMN = "apertura"


@dataclass(frozen=True)
class ViewTable:
    """Written rows of all views of one source, and the index of their places."""

    rows: DataFrame
    index: DataFrame

    def numbered(self) -> DataFrame:
        """All rows with ``position`` (from 1 in each view) and ``page``."""
        of_range = F.shiftright("place", RANGE_BITS) == F.col("range")
        index = self.index.withColumnRenamed("view_id", "of_view")
        rows = self.rows.join(index, (F.col("view_id") == F.col("of_view")) & of_range)
        position = F.col("place") - F.col("first_place") + F.col("before") + 1
        return (rows.withColumn("position", position).withColumn("page", F.expr(f"(position - 1) div {PAGE_ROWS} + 1"))
                .drop("of_view", "range", "first_place", "before", "n", "place"))

    def page(self, view_id: int, number: int) -> DataFrame:
        """The rows of one page in order; empty past the end."""
        start = (number - 1) * PAGE_ROWS
        touched = self.index.where((F.col("view_id") == view_id) & (F.col("before") < start + PAGE_ROWS)
                                   & (F.col("before") + F.col("n") > start)).collect()
        wanted = F.lit(False)
        for r in touched:
            first = r["first_place"] + max(0, start - r["before"])
            last = r["first_place"] + min(r["n"], start + PAGE_ROWS - r["before"]) - 1
            wanted |= F.col("place").between(first, last)
        return self.rows.where((F.col("view_id") == view_id) & wanted).orderBy("place").drop("place")


def sort_column(ds: Dataset, view: SavedView) -> str:
    """The view's date column, or the opening time where that is no date column."""
    column = ds.resolve(view.date_range.column)
    return column if column is not None and ds.kind(column) == "date" else TIME_COLUMN


def placed_rows(ds: Dataset, views: list[SavedView], dayfirst: bool = True) -> DataFrame:
    """The rows that each view selects, in ranges of their order and by view in each range, with their ``place``."""
    plans = view_plans(ds, views, dayfirst)
    sorts = {}
    for v in views:
        sorts.setdefault(sort_column(ds, v), []).append(F.when(plans[v.view_id].predicate, F.lit(v.view_id).cast("bigint")))
    tags = [F.struct(F.lit(i).alias("sort"), ds.ts(column).alias("sort_time"), F.array_compact(F.array(*ids)).alias("view_ids"))
            for i, (column, ids) in enumerate(sorts.items())]
    tagged = ds.df.select(F.explode(F.array(*tags)).alias("v"), *ds.columns).where(F.size("v.view_ids") > 0).select("v.*", *ds.columns)
    order = [F.col("sort_time").desc_nulls_last(), *[F.col(c) for c in ds.order_by]]
    dealt = tagged.repartitionByRange("sort", *order).select(F.explode("view_ids").alias("view_id"), "sort_time", *ds.columns)
    return dealt.sortWithinPartitions("view_id", *order).withColumn("place", F.monotonically_increasing_id())


def write_view_tables(ds: Dataset, views: list[SavedView], folder: str, dayfirst: bool = True) -> ViewTable:
    """Writes every row that each view selects, newest first, with the source's original columns.

    Rows without a time come last; ties follow the source's own row order.
    Repeated rows stay.
    """
    spark = ds.df.sparkSession
    placed = placed_rows(ds, views, dayfirst)
    placed.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.schema(placed.schema).parquet(f"{folder}/rows")
    earlier = Window.partitionBy("view_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    index = (rows.groupBy("view_id", F.shiftright("place", RANGE_BITS).alias("range"))
             .agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    index.write.parquet(f"{folder}/index")
    return ViewTable(rows, spark.read.schema(index.schema).parquet(f"{folder}/index"))
