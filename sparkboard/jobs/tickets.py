"""Jobs over the ticket exports.

The ticket dashboard is scoped to 1-27 February 2026
(``shipped.TICKET_SCOPE``); the date-only end covers the 27th in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.dates import date_bucket
from sparkboard.functions.numbers import exact_mean, exact_sum
from sparkboard.functions.text import category_label, match_key
from sparkboard.jobs import common
from sparkboard.jobs.common import tickets
from sparkboard.operators import browse, measures
from sparkboard.operators.filters import filter_dataset, filter_report, plan_filters
from sparkboard.plans import shipped
from sparkboard.plans.dashboard import run_dashboard, values_and_errors, with_request
from sparkboard.session import new_work_dir
from sparkboard.specs import Chart, Dashboard, DateRange, Filter, Kpi

FEBRUARY_2026 = DateRange("apertura", "01/02/2026", "27/02/2026")


def kpi_batch_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = filter_dataset(tickets(spark, base_dir), (), shipped.TICKET_SCOPE)
    return measures.kpi_batch(ds, shipped.ticket_dashboard().kpis)


def ticket_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_dashboard_result(spark, base_dir).values


def ticket_dashboard_result(spark: SparkSession, base_dir: str):
    return run_dashboard(spark, tickets(spark, base_dir), shipped.ticket_dashboard())


def default_ticket_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return default_ticket_dashboard_result(spark, base_dir).values


def default_ticket_dashboard_result(spark: SparkSession, base_dir: str):
    ds = tickets(spark, base_dir)
    return run_dashboard(spark, ds, shipped.default_sales_dashboard(ds))


def branch_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.composition(tickets(spark, base_dir), "empresa", "total", "sum", 10)


def party_size_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.top_categories(tickets(spark, base_dir), "personas", "total", "sum", 10)


def payment_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.top_categories(tickets(spark, base_dir), "pagado", None, "count", 10)


def monthly_ticket_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    series = measures.time_series(tickets(spark, base_dir), "apertura", "total", "sum", "month")
    return series.select("label", F.col("lines").alias("tickets"), F.col("value").alias("total_sum"))


def date_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per year, month and day bucket, all three in one grouped pass."""
    ds = tickets(spark, base_dir)
    ts = ds.ts("apertura")
    buckets = F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), date_bucket(ts, g).alias("bucket"))
        for g in ("year", "month", "day")]))
    return (ds.df.where(ts.isNotNull()).select(buckets.alias("b")).select("b.*")
            .groupBy("granularity", "bucket").agg(F.count(F.lit(1)).alias("lines")))


def facet_table_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return browse.facet_values(tickets(spark, base_dir), ["empresa", "pagado", "cancelado"], 30)


def sort_tickets_by_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket line by parsed total, largest first, written in full."""
    ds = tickets(spark, base_dir)
    rows = ds.df.select("export_id", "row_no", "empresa", "apertura", "total", "total_num")
    orders = [F.col("total_num").desc_nulls_last(), F.col("export_id").asc(), F.col("row_no").asc()]
    path = new_work_dir(spark, "sort_tickets_by_total")
    return browse.sorted_with_positions(rows, orders, path).select(
        "position", "export_id", "row_no", "empresa", "apertura", "total", "total_num")


def normalize_branch_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw branch text with its match key, chart label and line count."""
    rows = tickets(spark, base_dir).df
    return rows.groupBy(F.col("empresa").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", match_key(F.col("raw")).alias("match_key"), category_label(F.col("raw")).alias("label"),
        "rows")


def filter_party_in(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = filter_dataset(tickets(spark, base_dir),
                        (Filter("personas", "in", values=("2", "4", "x", "2,0", "")),))
    return ds.df.select("export_id", "row_no", "personas", "personas_num")


def filter_opening_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = filter_dataset(tickets(spark, base_dir), (Filter("apertura", "lte", "01/02/2026"),))
    return ds.df.select("export_id", "row_no", "apertura", "apertura_ts")


BRANCH_LITERAL = "  SUCURSAL centro"


def filter_branch_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = tickets(spark, base_dir)
    equal = ds.key("empresa") == match_key(F.lit(BRANCH_LITERAL))
    return ds.df.select("export_id", "row_no", "empresa", equal.alias("is_eq"), (~equal).alias("is_neq"))


BRANCH_ITEMS = (" sucursal norte ", "SUCURSAL SUR", "", "Sucursal Centro")


def filter_branch_in(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = filter_dataset(tickets(spark, base_dir), (Filter("empresa", "in", values=BRANCH_ITEMS),))
    return ds.df.select("export_id", "row_no", "empresa")


def filter_opening_range(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = filter_dataset(tickets(spark, base_dir), (), FEBRUARY_2026)
    return ds.df.select("export_id", "row_no", "apertura", "apertura_ts")


STACKED_FILTERS = (
    Filter("pagado", "eq", "TRUE"),
    Filter("total", "gte", "500"),
    Filter("sucursal", "eq", "x"),
    Filter("personas", "contains", "2"),
    Filter("empresa", "neq", ""),
)


def filter_stack_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines passing every usable filter and the February range."""
    ds = filter_dataset(tickets(spark, base_dir), STACKED_FILTERS, FEBRUARY_2026)
    return ds.df.select("export_id", "row_no", "pagado", "total_num", "apertura_ts")


def filter_stack_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the stacked filters were applied, skipped or ignored, why, and the rows each keeps on its own."""
    ds = tickets(spark, base_dir)
    return filter_report(ds, plan_filters(ds, STACKED_FILTERS, FEBRUARY_2026))


REQUEST_TEMPLATE = Dashboard(
    id="ticket_request",
    kpis=(Kpi("kpi_tickets", "total", "count"), Kpi("kpi_promedio", "total", "avg"),
          Kpi("kpi_empresa", "empresa", "sum"), Kpi("kpi_propina", "propina", "sum")),
    charts=(Chart("chart_ventas", "categorias", "empresa", "total", "sum", top_n=10),
            Chart("chart_mediana", "categorias", "empresa", "total", "median")),
    filters=(Filter("personas", "gte", "2"),),
    date_range=DateRange(start="05/02/2026"))


def ticket_request_result(spark: SparkSession, base_dir: str):
    """A caller's request on the template: values, error messages, and the filters and range in effect."""
    board = with_request(REQUEST_TEMPLATE, (Filter("empresa", "neq", " sucursal NORTE "),),
                         DateRange(" APERTURA "), shipped.TICKET_SCOPE)
    return run_dashboard(spark, tickets(spark, base_dir), board)


def ticket_request_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All widgets of the requested dashboard; those that cannot run are marked as not valid."""
    return values_and_errors(spark, ticket_request_result(spark, base_dir))


def selection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of one branch in February 2026 next to all rows, in one aggregate."""
    ds = tickets(spark, base_dir)
    plan = plan_filters(ds, (Filter("empresa", "eq", "Sucursal Centro"),), FEBRUARY_2026)
    return ds.df.agg(F.count_if(plan.predicate).alias("selected_rows"),
                     F.count(F.lit(1)).alias("total_rows"))


def kpis_per_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticket KPI cards per branch match key, in one grouped pass."""
    ds = tickets(spark, base_dir)
    return ds.df.groupBy(ds.key("empresa").alias("match_key")).agg(
        F.count(F.lit(1)).alias("tickets"),
        exact_sum(ds.num_sql("total")).alias("total_sum"),
        exact_mean(ds.num_sql("total")).alias("total_avg"),
        exact_sum(ds.num_sql("personas")).alias("personas_sum"),
        exact_sum(ds.num_sql("totalarticulos")).alias("articulos_sum"),
    )


TREND_ORIGIN = "2025-01-01"


def daily_sales_trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of each branch's daily sales (x: days since 2025-01-01)."""
    ds = tickets(spark, base_dir)
    ts, total = ds.ts("apertura"), ds.num("total")
    points = (ds.df.where(ts.isNotNull() & total.isNotNull())
              .groupBy(ds.key("empresa").alias("match_key"),
                       F.datediff(F.to_date(ts), F.lit(TREND_ORIGIN).cast("date")).alias("x"))
              .agg(exact_sum(ds.num_sql("total")).alias("y")))
    fit = points.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))
    enough = F.col("days") >= 2
    return fit.select("match_key", "days", F.when(enough, F.col("slope")).alias("slope"),
                      F.when(enough, F.col("intercept")).alias("intercept"))


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
_TYPED = f"typed AS ({common.TYPED_TICKET_ROWS_SQL})"
_FEBRUARY = "apertura_ts >= TIMESTAMP '2026-02-01 00:00:00' AND apertura_ts < TIMESTAMP '2026-02-28 00:00:00'"
_KEY = common.sql_match_key("empresa")


def _top_sql(label: str, value: str, n: int = 10, scope: str = "TRUE", typed: bool = True) -> str:
    head = f"WITH {_TYPED}, " if typed else "WITH "
    return (f"{head}g AS (SELECT {common.sql_label(label)} AS label, {value} AS value FROM typed "
            f"WHERE {scope} GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label) "
            f"AS INTEGER) AS position, label, value FROM g ORDER BY value DESC NULLS LAST, label LIMIT {n}")


KPI_BATCH_TICKETS_SQL = (
    f"WITH {_TYPED} SELECT sum(total_num) AS kpi_venta_total, count(*) AS kpi_tickets, "
    f"avg(total_num) AS kpi_ticket_promedio, sum(personas_num) AS kpi_personas_totales, "
    f"sum(totalarticulos_num) AS kpi_articulos_vendidos FROM typed WHERE {_FEBRUARY}")
TICKET_REQUEST_DASHBOARD_SQL = (
    f"WITH {_TYPED}, kept AS (SELECT *, {common.sql_label('empresa')} AS branch FROM typed WHERE personas_num >= 2 "
    f"AND {common.sql_match_key('empresa')} <> 'sucursal norte' "
    "AND apertura_ts >= TIMESTAMP '2026-02-05' AND apertura_ts < TIMESTAMP '2026-02-28'), "
    "top AS (SELECT branch, sum(total_num) AS value FROM kept GROUP BY 1), "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, branch) AS INTEGER) AS position, * FROM top) "
    "SELECT 'kpi_tickets' AS widget_id, 1 AS position, NULL AS label, CAST(count(*) AS DOUBLE) AS value, true AS valid FROM kept "
    "UNION ALL SELECT 'kpi_promedio', 1, NULL, avg(total_num), true FROM kept "
    "UNION ALL SELECT 'chart_ventas', position, branch, value, true FROM ranked WHERE position <= 10 "
    "UNION ALL SELECT unnest(['kpi_empresa', 'kpi_propina', 'chart_mediana']), 1, NULL, NULL, false")
BRANCH_SHARE_SQL = (
    f"WITH top AS ({_top_sql('empresa', 'sum(total_num)')}) SELECT position, label, value, "
    f"CASE WHEN sum(value) OVER () <> 0 THEN value / sum(value) OVER () END AS share FROM top")
PARTY_SIZE_TOTALS_SQL = _top_sql("personas", "sum(total_num)")
PAYMENT_STATE_COUNTS_SQL = _top_sql("pagado", "count(*)")
MONTHLY_TICKET_TREND_SQL = (
    f"WITH {_TYPED} SELECT strftime(apertura_ts, '%Y-%m') AS label, count(*) AS tickets, "
    f"sum(total_num) AS total_sum FROM typed WHERE apertura_ts IS NOT NULL GROUP BY 1")
DATE_BUCKETS_SQL = (
    f"WITH {_TYPED}, b AS (SELECT 'year' AS granularity, strftime(apertura_ts, '%Y') AS bucket FROM typed "
    f"WHERE apertura_ts IS NOT NULL UNION ALL SELECT 'month', strftime(apertura_ts, '%Y-%m') FROM typed "
    f"WHERE apertura_ts IS NOT NULL UNION ALL SELECT 'day', strftime(apertura_ts, '%Y-%m-%d') FROM typed "
    f"WHERE apertura_ts IS NOT NULL) SELECT granularity, bucket, count(*) AS lines FROM b GROUP BY 1, 2")
FACET_TABLE_TICKETS_SQL = (
    "WITH v AS (" + " UNION ".join(
        f"SELECT DISTINCT '{c}' AS column_name, {common.sql_strip_whitespace(c)} AS value FROM ticket_rows "
        f"WHERE {common.sql_strip_whitespace(c)} <> ''" for c in ("empresa", "pagado", "cancelado"))
    + "), r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) "
      "AS rank, value FROM v) SELECT * FROM r WHERE rank <= 30")
SORT_TICKETS_BY_TOTAL_SQL = (
    f"WITH {_TYPED} SELECT row_number() OVER (ORDER BY total_num DESC NULLS LAST, export_id, row_no) AS position, "
    f"export_id, row_no, empresa, apertura, total, total_num FROM typed")
NORMALIZE_BRANCH_NAMES_SQL = (
    f"SELECT empresa AS raw, {_KEY} AS match_key, {common.sql_label('empresa')} AS label, count(*) AS rows "
    f"FROM ticket_rows GROUP BY empresa")
FILTER_PARTY_IN_SQL = (
    f"WITH {_TYPED} SELECT export_id, row_no, personas, personas_num FROM typed WHERE personas_num IN (2.0, 4.0)")
FILTER_OPENING_COMPARE_SQL = (
    f"WITH {_TYPED} SELECT export_id, row_no, apertura, apertura_ts FROM typed "
    f"WHERE apertura_ts <= TIMESTAMP '2026-02-01 00:00:00'")
FILTER_BRANCH_EQUALS_SQL = (
    f"SELECT export_id, row_no, empresa, {_KEY} = 'sucursal centro' AS is_eq, "
    f"NOT ({_KEY} = 'sucursal centro') AS is_neq FROM ticket_rows")
FILTER_BRANCH_IN_SQL = (
    f"SELECT export_id, row_no, empresa FROM ticket_rows "
    f"WHERE {_KEY} IN ('sucursal norte', 'sucursal sur', 'sucursal centro')")
FILTER_OPENING_RANGE_SQL = f"WITH {_TYPED} SELECT export_id, row_no, apertura, apertura_ts FROM typed WHERE {_FEBRUARY}"
FILTER_STACK_TICKETS_SQL = (
    f"WITH {_TYPED} SELECT export_id, row_no, pagado, total_num, apertura_ts FROM typed "
    f"WHERE {common.sql_match_key('pagado')} = 'true' AND total_num >= 500 AND {_FEBRUARY}")
SELECTION_SUMMARY_SQL = (
    f"WITH {_TYPED} SELECT count(*) FILTER (WHERE {_KEY} = 'sucursal centro' AND {_FEBRUARY}) AS selected_rows, "
    f"count(*) AS total_rows FROM typed")
KPIS_PER_BRANCH_SQL = (
    f"WITH {_TYPED} SELECT {_KEY} AS match_key, count(*) AS tickets, sum(total_num) AS total_sum, "
    f"avg(total_num) AS total_avg, sum(personas_num) AS personas_sum, sum(totalarticulos_num) AS articulos_sum "
    f"FROM typed GROUP BY 1")
DAILY_SALES_TREND_LINE_SQL = (
    f"WITH {_TYPED}, p AS (SELECT {_KEY} AS match_key, "
    f"date_diff('day', DATE '2025-01-01', CAST(apertura_ts AS DATE)) AS x, sum(total_num) AS y FROM typed "
    f"WHERE apertura_ts IS NOT NULL AND total_num IS NOT NULL GROUP BY 1, 2) "
    f"SELECT match_key, count(*) AS days, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope, "
    f"CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept FROM p GROUP BY 1")


def _dashboard_sql(scope: str, kpis: list[tuple[str, str]], charts: list[tuple[str, str, str]],
                   trend: str = "chart_tendencia_diaria") -> str:
    kpi_rows = " UNION ALL ".join(
        f"SELECT '{w}' AS widget_id, 1 AS position, CAST(NULL AS VARCHAR) AS label, "
        f"CAST(({expr}) AS DOUBLE) AS value FROM typed WHERE {scope}" for w, expr in kpis)
    tops = " UNION ALL ".join(
        f"SELECT '{w}' AS widget_id, position, label, CAST(value AS DOUBLE) AS value "
        f"FROM ({_top_sql(label, value, 10, scope, typed=False)})" for w, label, value in charts)
    days = (f"SELECT '{trend}' AS widget_id, row_number() OVER (ORDER BY label) AS position, label, value "
            f"FROM (SELECT strftime(apertura_ts, '%Y-%m-%d') AS label, sum(total_num) AS value FROM typed "
            f"WHERE {scope} AND apertura_ts IS NOT NULL GROUP BY 1)")
    return f"WITH {_TYPED} {kpi_rows} UNION ALL {tops} UNION ALL {days}"


TICKET_DASHBOARD_SQL = _dashboard_sql(
    _FEBRUARY,
    [("kpi_venta_total", "sum(total_num)"), ("kpi_tickets", "count(*)"), ("kpi_ticket_promedio", "avg(total_num)"),
     ("kpi_personas_totales", "sum(personas_num)"), ("kpi_articulos_vendidos", "sum(totalarticulos_num)")],
    [("chart_ventas_por_empresa", "empresa", "sum(total_num)"),
     ("chart_participacion_sucursal", "empresa", "sum(total_num)"),
     ("chart_ventas_por_personas", "personas", "sum(total_num)")])
DEFAULT_TICKET_DASHBOARD_SQL = _dashboard_sql(
    "TRUE",
    [("kpi_venta_total", "sum(total_num)"), ("kpi_registros", "count(*)"), ("kpi_promedio_personas", "avg(personas_num)"),
     ("kpi_venta_maxima", "max(total_num)"), ("kpi_articulos_vendidos", "sum(totalarticulos_num)")],
    [("chart_venta_por_personas", "personas", "sum(total_num)"),
     ("chart_subtotal_personas", "personas", "sum(subtotal_num)"),
     ("chart_estado_pago", "pagado", "count(*)")])
