"""Saved dashboard views: stored filters and date ranges over a source table.

The view catalogue is small and fixed in size, so it is read to the driver
and each view becomes a predicate; the literals of all views of a source are
parsed together in one small job. Work over the data is then batched per
source table: one aggregate answers every view's row count, and one
aggregation pass computes every view's dashboard, because each row lists
the views it belongs to and rows with equal lists are added up together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.operators.filters import (SKIPPED, FilterPlan, literal_texts, parse_literals,
                                          plan_filters, report_rows)
from sparkboard.plans import shipped
from sparkboard.plans.dashboard import dashboard_series, tagged_series_values
from sparkboard.specs import DateRange, Filter

SOURCE_KINDS = ("productos", "tickets", "snapshots")


@dataclass(frozen=True)
class SavedView:
    view_id: int
    source_kind: str
    title: str
    filters: tuple[Filter, ...]
    date_range: DateRange


def load_views(saved_views: DataFrame) -> list[SavedView]:
    """Reads the view catalogue to the driver (it does not grow with the data)."""
    views = []
    for row in saved_views.orderBy("view_id").collect():
        filters = tuple(Filter(f["column"], f["operator"], f["value"],
                               tuple(f["values"]) if f["values"] is not None else None)
                        for f in (row["filters"] or []))
        rng = DateRange(row["date_column"], row["range_start"], row["range_end"], row["range_enabled"])
        views.append(SavedView(int(row["view_id"]), str(row["source_kind"]), row["title"], filters, rng))
    return views


def view_plans(ds: Dataset, views: list[SavedView], dayfirst: bool = True) -> dict[int, FilterPlan]:
    """Every view's filter plan over ``ds``; all their literals are parsed in one job."""
    numbers: list[str] = []
    dates: list[tuple[str, bool]] = []
    for v in views:
        n, d = literal_texts(ds, v.filters, v.date_range, dayfirst)
        numbers += n
        dates += d
    literals = parse_literals(ds.df.sparkSession, sorted(set(numbers)), sorted(set(dates)))
    return {v.view_id: plan_filters(ds, v.filters, v.date_range, dayfirst, literals) for v in views}


REPORT_SCHEMA = ("view_id bigint, source_kind string, item string, filter_index int, "
                 "column_requested string, column_resolved string, logical_type string, "
                 "operator string, status string, reason string")


def filter_report(spark: SparkSession, views: list[SavedView], datasets: dict[str, Dataset],
                  dayfirst: bool = True) -> DataFrame:
    """One row per filter (and one per date range) of every view, with its outcome."""
    rows = []
    for kind in sorted({v.source_kind for v in views}):
        chosen = [v for v in views if v.source_kind == kind]
        ds = datasets.get(kind)
        if ds is None:
            rows += [(v.view_id, kind, "view", None, None, None, None, None, SKIPPED, "unknown source")
                     for v in chosen]
            continue
        plans = view_plans(ds, chosen, dayfirst)
        for v in chosen:
            plan = plans[v.view_id]
            rows += [(v.view_id, kind, "filter", *r) for r in report_rows(plan)]
            rng = plan.date_range
            rows.append((v.view_id, kind, "range", None,
                         None if v.date_range.column is None else str(v.date_range.column), rng.column,
                         "date" if rng.column else None, "range", rng.status, rng.reason))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def view_counts(views: list[SavedView], datasets: dict[str, Dataset], dayfirst: bool = True) -> DataFrame:
    """Rows selected by each view next to its source's rows: one aggregate per source."""
    parts = []
    for kind in SOURCE_KINDS:
        chosen = [v for v in views if v.source_kind == kind]
        ds = datasets.get(kind)
        if not chosen or ds is None:
            continue
        plans = view_plans(ds, chosen, dayfirst)
        counts = ds.df.agg(F.count(F.lit(1)).alias("total_rows"),
                           *[F.count_if(plans[v.view_id].predicate).alias(f"v{v.view_id}") for v in chosen])
        entries = F.array(*[F.struct(F.lit(v.view_id).cast("bigint").alias("view_id"),
                                     F.lit(v.title).alias("title"),
                                     F.col(f"v{v.view_id}").alias("selected_rows")) for v in chosen])
        parts.append(counts.select(F.lit(kind).alias("source_kind"), "total_rows", F.explode(entries).alias("e"))
                     .select("e.view_id", "source_kind", "e.title", "e.selected_rows", "total_rows"))
    return _union(parts)


def dashboard_for(kind: str, ds: Dataset):
    if kind == "productos":
        return shipped.product_dashboard(None)
    if kind == "tickets":
        return shipped.ticket_dashboard(None)
    return shipped.default_sales_dashboard(ds)


def view_dashboards(spark: SparkSession, views: list[SavedView], datasets: dict[str, Dataset],
                    dayfirst: bool = True) -> DataFrame:
    """Each view's dashboard (the shipped one of its source) under the view's own scope.

    Per source, every row lists the views whose predicate it passes, and rows with
    equal lists are aggregated together. A widget that the source cannot serve has
    one row for each view, with ``valid`` false and the reason in ``error``.
    """
    parts = []
    for kind in SOURCE_KINDS:
        chosen = [v for v in views if v.source_kind == kind]
        ds = datasets.get(kind)
        if not chosen or ds is None:
            continue
        plans = view_plans(ds, chosen, dayfirst)
        ids = [v.view_id for v in chosen]
        tags = F.array_compact(F.array(*[F.when(plans[i].predicate, F.lit(i).cast("bigint")) for i in ids]))
        series, errors = dashboard_series(ds, dashboard_for(kind, ds))
        values = tagged_series_values(spark, ds.df.withColumn("view_ids", tags), series, "view_ids", "view_id", ids)
        failed = spark.createDataFrame([(i, widget, 1, reason) for i in ids for widget, reason in errors],
                                       "view_id bigint, widget_id string, position int, error string")
        both = values.withColumn("valid", F.lit(True)).unionByName(failed.withColumn("valid", F.lit(False)), allowMissingColumns=True)
        parts.append(both.select("view_id", F.lit(kind).alias("source_kind"), "widget_id", "position", "label", "value", "valid", "error"))
    return _union(parts)
