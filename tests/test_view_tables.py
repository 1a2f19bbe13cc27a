"""Written view tables against each view filtered and sorted on its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkboard.dataset import product_dataset
from sparkboard.plans import view_tables
from sparkboard.plans.saved_views import SavedView, view_plans
from sparkboard.specs import DateRange, Filter

VIEWS = [SavedView(1, "productos", "all", (), DateRange("no such column", None, None, None)),
         SavedView(2, "productos", "dear", (Filter(" TOTAL ", "gt", "20", None),), DateRange("apertura", "02/01/2025", None, None)),
         SavedView(3, "productos", "none", (Filter("producto", "eq", "not sold", None),), DateRange("apertura", None, None, True))]


def made_up_products(spark, n):
    """Invented lines with repeated rows, equal times and times that don't parse."""
    rows = [(1 + i % 3, i // 3, f"{1 + i % 5:02d}/01/2025 09:{i % 7:02d}" if i % 11 else "sin fecha", "Taco", str(i % 40)) for i in range(n)]
    rows += rows[:3]
    lines = spark.createDataFrame(rows, "export_id bigint, row_no int, apertura string, producto string, total string")
    for name in ("hora", "grupo", "clasificacion", "cantidad", "precio", "preciocatalogo", "subtotal", "mesero"):
        lines = lines.withColumn(name, F.lit(None).cast("string"))
    files = spark.createDataFrame([(i, ".", True) for i in (1, 2, 3)], "export_id bigint, decimal_mark string, dayfirst boolean")
    return product_dataset(lines, files)


def test_positions_and_pages_match_single_views(spark, tmp_path):
    ds = made_up_products(spark, 700)
    table = view_tables.write_view_tables(ds, VIEWS, str(tmp_path / "views"))
    found = table.numbered().orderBy("view_id", "position").collect()
    for view, plan in view_plans(ds, VIEWS).items():
        expected = plan.apply(ds.df).orderBy(F.col("apertura_ts").desc_nulls_last(), "export_id", "row_no").collect()
        own = [r for r in found if r.view_id == view]
        assert [r.position for r in own] == list(range(1, len(expected) + 1))
        assert [(r.sort_time, r.export_id, r.row_no, r.total) for r in own] == [
            (r.apertura_ts, r.export_id, r.row_no, r.total) for r in expected]
        for page in (1, 3, 8, 99):
            shown = [(r.export_id, r.row_no) for r in table.page(view, page).collect()]
            assert shown == [(r.export_id, r.row_no) for r in expected[(page - 1) * 100:page * 100]]
            assert shown == [(r.export_id, r.row_no) for r in own if r.page == page]


def test_a_row_is_shuffled_once_for_all_its_views(spark):
    plan = view_tables.placed_rows(made_up_products(spark, 20), VIEWS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(view_ids") < plan.index("RepartitionByExpression")
