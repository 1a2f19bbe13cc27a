"""Jobs over the saved dashboard views and their source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.jobs.common import products, snapshots, tickets
from sparkboard.plans import saved_views, view_tables
from sparkboard.session import new_work_dir
from sparkboard.sources import exports


def _load(spark: SparkSession, base_dir: str, typed: bool = False):
    """The view catalogue and the three source datasets.

    With ``typed``, the split sources are typed once and written, so every
    view's predicates read stored companions instead of parsing again.
    """
    views = saved_views.load_views(exports.read_table(spark, base_dir, "saved_views"))
    datasets = {"productos": products(spark, base_dir), "tickets": tickets(spark, base_dir),
                "snapshots": snapshots(spark, base_dir)}
    if typed:
        for kind in ("productos", "tickets"):
            ds = datasets[kind]
            stored = exports.materialize(ds.df, new_work_dir(spark, f"saved_view_sources/{kind}"))
            datasets[kind] = ds.with_df(stored)
    return views, datasets


def saved_view_filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every filter and range of every view: resolved column, outcome and reason."""
    views, datasets = _load(spark, base_dir)
    return saved_views.filter_report(spark, views, datasets)


def saved_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each view selects next to its source's total rows."""
    views, datasets = _load(spark, base_dir)
    return saved_views.view_counts(views, datasets)


def saved_view_dashboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view's dashboard values under its own filters and date range."""
    views, datasets = _load(spark, base_dir, typed=True)
    return saved_views.view_dashboards(spark, views, datasets)


def saved_view_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written detail table of every view: which source row stands at which position and page.

    ``write_view_tables`` keeps the source's original columns next to them, in one
    table for each source.
    """
    views, datasets = _load(spark, base_dir, typed=True)
    folder = new_work_dir(spark, "saved_view_tables")
    ids = {"export_id": "bigint", "row_no": "int", "folio": "bigint"}
    parts = []
    for kind, ds in datasets.items():
        chosen = [v for v in views if v.source_kind == kind]
        if chosen:
            rows = view_tables.write_view_tables(ds, chosen, f"{folder}/{kind}").numbered()
            own = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in ids.items()]
            parts.append(rows.select("view_id", "position", "page", *own, "sort_time"))
    return reduce(DataFrame.unionByName, parts)
