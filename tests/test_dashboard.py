"""Whole-dashboard evaluation: one shared filter, per-widget errors, separate table."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import exact_mean, exact_sum, parse_number_declared
from sparkboard.jobs import products, tickets
from sparkboard.operators import filters
from sparkboard.plans.dashboard import run_dashboard, with_request
from sparkboard.specs import Chart, Dashboard, DateRange, Filter, Kpi, Table

# Rows made up for the test, with a decimal comma and day-first dates.
ROWS = [
    (1, "Cafe", "10,5", "01/05/2025 09:00"),
    (2, " cafe ", "1.000,00", "31/05/2025 23:59:59"),
    (3, "Te", "(2,5)", "01/06/2025"),
    (4, None, "n/d", "sin fecha"),
    (6, "Te", "4", "01/05/2025"),
]


def _dataset(spark):
    df = spark.createDataFrame(ROWS, "id int, cat string, amount string, opened string").withColumns({
        "amount_num": parse_number_declared("amount", ","),
        "opened_ts": parse_timestamp("opened", True)})
    return Dataset(df, {"id": "number", "cat": "text", "amount": "number", "opened": "date"},
                   {"amount": "amount_num", "opened": "opened_ts"}, ("id",))


def _values(result):
    return {(r["widget_id"], r["position"]): (r["label"], r["value"]) for r in result.values.collect()}


def test_widgets_share_one_filter_and_errors_stay_local(spark):
    board = Dashboard(
        id="t",
        kpis=(Kpi("rows", "id", "count"), Kpi("total", "amount", "sum"), Kpi("bad", "missing", "sum"), Kpi("text", "cat", "sum"),
              Kpi("avg", "amount", "avg")),
        charts=(Chart("by_cat", "categorias", "cat", "amount", "sum", top_n=2),
                Chart("trend", "tendencia", None, "amount", "sum", date_column="opened", granularity="day"),
                Chart("broken", "categorias", "nope", "amount", "sum"),
                Chart("share", "composicion", "cat", None, "count"),
                Chart("points", "scatter", "id", "amount", point_limit=2)),
        table=Table("detail", ("id", "cat"), 2, "amount", "desc"),
        date_range=DateRange("opened", "01/05/2025", "31/05/2025"))
    result = run_dashboard(spark, _dataset(spark), board)
    values = _values(result)
    assert dict(result.errors).keys() == {"bad", "text", "broken"}
    assert values[("rows", 1)] == (None, 3.0)
    assert values[("total", 1)] == (None, 1014.5)
    assert values[("avg", 1)] == (None, 1014.5 / 3)
    assert values[("by_cat", 1)] == ("cafe", 1000.0)
    assert values[("by_cat", 2)] == ("Cafe", 10.5)
    assert ("by_cat", 3) not in values
    assert values[("trend", 1)] == ("2025-05-01", 14.5)
    assert values[("trend", 2)] == ("2025-05-31", 1000.0)
    assert values[("share", 1)][0] in ("Cafe", "Te", "cafe")
    assert values[("points", 1)] == ("1.0", 10.5)
    assert [r["id"] for r in result.table.collect()] == [2, 1]


def test_kpis_exist_when_nothing_is_selected(spark):
    board = Dashboard(id="t", kpis=(Kpi("rows", "id", "count"), Kpi("total", "amount", "sum")),
                      charts=(Chart("by_cat", "categorias", "cat", "amount", "sum"),),
                      filters=(Filter("cat", "eq", "nothing-matches"),))
    values = _values(run_dashboard(spark, _dataset(spark), board))
    assert values == {("rows", 1): (None, 0.0), ("total", 1): (None, None)}


def test_requests_narrow_a_template():
    template = Dashboard(id="t", filters=(Filter("a", "eq", "1"),), date_range=DateRange("opened", "01/05/2025", " "))
    board = with_request(template, (Filter("b", "eq", "2"),), DateRange(end="03/05/2025"),
                         DateRange("other", "01/01/2025", "31/12/2025"))
    assert [f.column for f in board.filters] == ["a", "b"]
    assert board.date_range == DateRange("opened", "01/05/2025", "03/05/2025")


def test_sums_lose_no_value(spark):
    df = spark.createDataFrame([("a", 4e-7), ("a", 4e-7), ("b", 1e33), ("b", -1e33), ("b", 2.5), ("c", None)], "k string, v double")
    sums = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    assert sums["a"] == (8e-7, 4e-7) and sums["c"] == (None, None)
    assert sums["b"][0] == 2.5


def test_new_and_remembered_literals_mix(spark, monkeypatch):
    filters.parse_literals(spark, ["1,5"])
    monkeypatch.setattr(filters, "_LITERAL_CACHE_LIMIT", 0)
    assert filters.parse_literals(spark, ["1,5", "7"]).numbers == {"1,5": 1.5, "7": 7.0}


def test_duplicate_widget_ids_are_rejected(spark):
    board = Dashboard(id="t", kpis=(Kpi("x", "id", "count"), Kpi("x", "amount", "sum")))
    try:
        run_dashboard(spark, _dataset(spark), board)
    except ValueError:
        return
    raise AssertionError("duplicate ids accepted")


def test_shipped_dashboards_match_their_single_queries(spark, small_dir):
    board = {(r["widget_id"], r["position"]): r for r in products.product_dashboard(spark, small_dir).collect()}
    kpis = products.kpi_batch_products(spark, small_dir).first().asDict()
    for name, value in kpis.items():
        assert board[(name, 1)]["value"] == (None if value is None else float(value))
    result = products.product_dashboard_result(spark, small_dir)
    assert result.errors == []
    assert len(result.table.collect()) <= 100
    ticket = tickets.ticket_dashboard_result(spark, small_dir)
    assert ticket.errors == []
    assert len(ticket.table.collect()) <= 200


def test_default_report_picks_columns_by_name(spark, small_dir):
    from sparkboard.jobs.common import tickets as ticket_dataset
    from sparkboard.plans.shipped import pick_columns
    picked = pick_columns(ticket_dataset(spark, small_dir))
    assert picked["total"] == "total" and picked["total_articulos"] == "totalarticulos"
    assert picked["apertura"] == "apertura" and picked["pagado"] == "pagado"
    result = tickets.default_ticket_dashboard_result(spark, small_dir)
    assert result.errors == []
    assert {r["widget_id"] for r in result.values.collect()} >= {
        "kpi_venta_total", "kpi_registros", "kpi_promedio_personas", "kpi_venta_maxima",
        "kpi_articulos_vendidos", "chart_venta_por_personas", "chart_subtotal_personas", "chart_estado_pago"}
