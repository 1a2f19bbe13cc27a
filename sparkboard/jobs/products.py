"""Jobs over the product-line exports.

The product dashboard is scoped to May 2025 (``shipped.PRODUCT_SCOPE``);
single KPIs, the page count and the dashboard share that scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.functions.dates import date_bucket
from sparkboard.functions.numbers import exact_mean, exact_sum
from sparkboard.functions.text import category_label, match_key
from sparkboard.jobs import common
from sparkboard.jobs.common import products
from sparkboard.operators import browse, measures
from sparkboard.operators.filters import filter_dataset
from sparkboard.plans import shipped
from sparkboard.plans.dashboard import run_dashboard
from sparkboard.session import new_work_dir
from sparkboard.specs import Filter


def _scoped(spark: SparkSession, base_dir: str):
    return filter_dataset(products(spark, base_dir), (), shipped.PRODUCT_SCOPE)


def kpi_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product lines opened in May 2025, repeated lines each time."""
    return _scoped(spark, base_dir).df.agg(F.count(F.lit(1)).alias("lines"))


def kpi_sales_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = _scoped(spark, base_dir)
    return ds.df.agg(exact_sum(ds.num_sql("total")).alias("total_sum"))


def kpi_price_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = _scoped(spark, base_dir)
    return ds.df.agg(exact_mean(ds.num_sql("precio")).alias("price_avg"))


def kpi_total_min(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = _scoped(spark, base_dir)
    return ds.df.agg(F.min(ds.num("total")).alias("total_min"))


def kpi_total_max(spark: SparkSession, base_dir: str) -> DataFrame:
    ds = _scoped(spark, base_dir)
    return ds.df.agg(F.max(ds.num("total")).alias("total_max"))


def kpi_batch_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five KPI cards of the product dashboard in one aggregate."""
    return measures.kpi_batch(_scoped(spark, base_dir), shipped.product_dashboard().kpis)


def monthly_product_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five product KPIs for every month at once, in one grouped pass."""
    ds = products(spark, base_dir)
    ts = ds.ts("apertura")
    kpis = shipped.product_dashboard().kpis
    return (ds.df.where(ts.isNotNull())
            .groupBy(date_bucket(ts, "month").alias("month"))
            .agg(*[measures.kpi_value(ds, k.column, k.aggregation).alias(k.id) for k in kpis]))


def product_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return browse.page_count(_scoped(spark, base_dir), 100)


def top_products_by_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.top_categories(products(spark, base_dir), "producto", "total", "sum", 10)


def group_subtotal_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.top_categories(products(spark, base_dir), "grupo", "subtotal", "sum", 10)


def class_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.composition(products(spark, base_dir), "clasificacion", None, "count", 10)


def daily_total_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.time_series(products(spark, base_dir), "apertura", "total", "sum", "day")


def price_quantity_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.scatter_points(products(spark, base_dir), "cantidad", "precio", 150)


def distinct_group_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return browse.distinct_values(products(spark, base_dir), "grupo", 30)


def suggest_product_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions for 'TACO' under the class filter; the typed column is left out."""
    ds = filter_dataset(products(spark, base_dir), (Filter("clasificacion", "eq", "alimentos"),))
    return browse.distinct_values(ds, "producto", 30, search="TACO")


def sort_products_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product line sorted by name key, written in full and numbered."""
    ds = products(spark, base_dir)
    lines = ds.df.select("export_id", "row_no", "producto")
    orders = [match_key(F.col("producto")).asc(), F.col("export_id").asc(), F.col("row_no").asc()]
    path = new_work_dir(spark, "sort_products_by_name")
    return browse.sorted_with_positions(lines, orders, path).select(
        "position", "export_id", "row_no", "producto")


def product_detail_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 3 (rows 201-300) of the detail table, newest lines first."""
    return browse.table_page(products(spark, base_dir),
                             [c for c in shipped.PRODUCT_TABLE_COLUMNS], "apertura", "desc",
                             page=3, page_size=100)


def product_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that filters treat as one but charts show apart."""
    lines = products(spark, base_dir).df
    pairs = lines.groupBy(match_key(F.col("producto")).alias("match_key"),
                          category_label(F.col("producto")).alias("label")).agg(
        F.count(F.lit(1)).alias("lines"))
    return (pairs.groupBy("match_key")
            .agg(F.sort_array(F.collect_list("label")).alias("labels"), F.sum("lines").alias("lines"))
            .where(F.size("labels") >= 2))


REQUESTED_COLUMNS = [" TOTAL ", "producto", "Producto", "fecha", "MESERO"]


def select_columns_ignore_case(spark: SparkSession, base_dir: str) -> DataFrame:
    return browse.select_columns(products(spark, base_dir), REQUESTED_COLUMNS)


def filter_total_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose parsed total is greater than '1.234,56' (1234.56)."""
    ds = filter_dataset(products(spark, base_dir), (Filter("total", "gt", "1.234,56"),))
    return ds.df.select("export_id", "row_no", "total", "total_num")


def filter_product_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose product key contains 'café de' or '10%' as plain text."""
    ds = products(spark, base_dir)
    key = ds.key("producto")
    cafe = key.contains(match_key(F.lit("CAFÉ DE")))
    percent = key.contains(match_key(F.lit("10%")))
    return ds.df.select("export_id", "row_no", "producto", cafe.alias("matched_cafe"),
                        percent.alias("matched_percent")).where(
        F.col("matched_cafe") | F.col("matched_percent"))


def head_sample(spark: SparkSession, base_dir: str, n: int = 400) -> DataFrame:
    """The first ``n`` lines in file order (export_id, row_no)."""
    lines = products(spark, base_dir).df.select("export_id", "row_no", "apertura", "producto", "total")
    order = [F.col("export_id").asc(), F.col("row_no").asc()]
    first = lines.orderBy(*order).limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        F.col("position").cast("int"), "export_id", "row_no", "apertura", "producto", "total")


def product_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI and chart values of the shipped product dashboard for May 2025."""
    return product_dashboard_result(spark, base_dir).values


def product_dashboard_result(spark: SparkSession, base_dir: str):
    """The full dashboard result: values, the detail table page and errors."""
    return run_dashboard(spark, products(spark, base_dir), shipped.product_dashboard())


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
_TYPED = f"typed AS ({common.TYPED_PRODUCT_LINES_SQL})"
_MAY = "apertura_ts >= TIMESTAMP '2025-05-01 00:00:00' AND apertura_ts < TIMESTAMP '2025-06-01 00:00:00'"

KPI_LINE_COUNT_SQL = f"WITH {_TYPED} SELECT count(*) AS lines FROM typed WHERE {_MAY}"
KPI_SALES_SUM_SQL = f"WITH {_TYPED} SELECT sum(total_num) AS total_sum FROM typed WHERE {_MAY}"
KPI_PRICE_AVG_SQL = f"WITH {_TYPED} SELECT avg(precio_num) AS price_avg FROM typed WHERE {_MAY}"
KPI_TOTAL_MIN_SQL = f"WITH {_TYPED} SELECT min(total_num) AS total_min FROM typed WHERE {_MAY}"
KPI_TOTAL_MAX_SQL = f"WITH {_TYPED} SELECT max(total_num) AS total_max FROM typed WHERE {_MAY}"
KPI_BATCH_PRODUCTS_SQL = (
    f"WITH {_TYPED} SELECT sum(total_num) AS kpi_venta_total, count(*) AS kpi_registros, "
    f"avg(precio_num) AS kpi_precio_promedio, max(total_num) AS kpi_venta_maxima, "
    f"sum(cantidad_num) AS kpi_cantidad_total FROM typed WHERE {_MAY}")
MONTHLY_PRODUCT_KPIS_SQL = (
    f"WITH {_TYPED} SELECT strftime(apertura_ts, '%Y-%m') AS month, sum(total_num) AS kpi_venta_total, "
    f"count(*) AS kpi_registros, avg(precio_num) AS kpi_precio_promedio, max(total_num) AS kpi_venta_maxima, "
    f"sum(cantidad_num) AS kpi_cantidad_total FROM typed WHERE apertura_ts IS NOT NULL GROUP BY 1")
PRODUCT_PAGE_COUNT_SQL = (
    f"WITH {_TYPED} SELECT count(*) AS total_rows, 100 AS page_size, "
    f"greatest(1, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS total_pages FROM typed WHERE {_MAY}")


def _top_sql(label: str, value: str, n: int = 10, scope: str = "TRUE") -> str:
    return (f"WITH {_TYPED}, g AS (SELECT {common.sql_label(label)} AS label, {value} AS value FROM typed "
            f"WHERE {scope} GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label) AS INTEGER) "
            f"AS position, label, value FROM g ORDER BY value DESC NULLS LAST, label LIMIT {n}")


TOP_PRODUCTS_BY_TOTAL_SQL = _top_sql("producto", "sum(total_num)")
GROUP_SUBTOTAL_TOP_SQL = _top_sql("grupo", "sum(subtotal_num)")
CLASS_COMPOSITION_SQL = (
    f"WITH top AS ({_top_sql('clasificacion', 'count(*)')}) "
    f"SELECT position, label, value, value / sum(value) OVER () AS share FROM top")
DAILY_TOTAL_TREND_SQL = (
    f"WITH {_TYPED} SELECT strftime(apertura_ts, '%Y-%m-%d') AS label, sum(total_num) AS value, "
    f"count(*) AS lines FROM typed WHERE apertura_ts IS NOT NULL GROUP BY 1")
PRICE_QUANTITY_POINTS_SQL = (
    f"WITH {_TYPED} SELECT CAST(row_number() OVER (ORDER BY export_id, row_no) AS INTEGER) AS position, "
    f"cantidad_num AS x, precio_num AS y FROM typed WHERE cantidad_num IS NOT NULL AND precio_num IS NOT NULL "
    f"ORDER BY export_id, row_no LIMIT 150")
_TRIMMED_GROUP = common.sql_strip_whitespace("grupo")
DISTINCT_GROUP_VALUES_SQL = (
    f"WITH v AS (SELECT DISTINCT {_TRIMMED_GROUP} AS value FROM product_lines WHERE {_TRIMMED_GROUP} <> '') "
    f"SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value FROM v ORDER BY value LIMIT 30")
_TRIMMED_PRODUCT = common.sql_strip_whitespace("producto")
SUGGEST_PRODUCT_VALUES_SQL = (
    f"WITH v AS (SELECT DISTINCT {_TRIMMED_PRODUCT} AS value FROM product_lines "
    f"WHERE {common.sql_match_key('clasificacion')} = 'alimentos' "
    f"AND contains({common.sql_match_key('producto')}, 'taco') AND {_TRIMMED_PRODUCT} <> '') "
    f"SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value FROM v ORDER BY value LIMIT 30")
SORT_PRODUCTS_BY_NAME_SQL = (
    f"SELECT row_number() OVER (ORDER BY {common.sql_match_key('producto')}, export_id, row_no) AS position, "
    f"export_id, row_no, producto FROM product_lines")
PRODUCT_DETAIL_PAGE_SQL = (
    f"WITH {_TYPED}, s AS (SELECT row_number() OVER (ORDER BY apertura_ts DESC NULLS LAST, export_id, row_no) "
    f"AS position, apertura, hora, producto, grupo, clasificacion, cantidad, precio, total, mesero FROM typed) "
    f"SELECT * FROM s WHERE position BETWEEN 201 AND 300")
PRODUCT_NAME_VARIANTS_SQL = (
    f"WITH p AS (SELECT {common.sql_match_key('producto')} AS match_key, {common.sql_label('producto')} AS label "
    f"FROM product_lines) SELECT match_key, list(DISTINCT label ORDER BY label) AS labels, count(*) AS lines "
    f"FROM p GROUP BY match_key HAVING count(DISTINCT label) >= 2")
SELECT_COLUMNS_IGNORE_CASE_SQL = "SELECT total, producto, mesero FROM product_lines"
FILTER_TOTAL_COMPARE_SQL = f"WITH {_TYPED} SELECT export_id, row_no, total, total_num FROM typed WHERE total_num > 1234.56"
FILTER_PRODUCT_CONTAINS_SQL = (
    f"WITH k AS (SELECT export_id, row_no, producto, {common.sql_match_key('producto')} AS key FROM product_lines) "
    f"SELECT export_id, row_no, producto, contains(key, 'café de') AS matched_cafe, "
    f"contains(key, '10%') AS matched_percent FROM k WHERE contains(key, 'café de') OR contains(key, '10%')")
HEAD_SAMPLE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY export_id, row_no) AS INTEGER) AS position, export_id, row_no, "
    "apertura, producto, total FROM product_lines ORDER BY export_id, row_no LIMIT 400")


def _dashboard_sql(scope: str) -> str:
    kpis = (f"SELECT * FROM (VALUES ('kpi_venta_total'), ('kpi_registros'), ('kpi_precio_promedio'), "
            f"('kpi_venta_maxima'), ('kpi_cantidad_total')) w(widget_id)")
    agg = (f"SELECT sum(total_num) AS a, count(*) AS b, avg(precio_num) AS c, max(total_num) AS d, "
           f"sum(cantidad_num) AS e FROM typed WHERE {scope}")
    kpi_rows = (f"SELECT w.widget_id, 1 AS position, CAST(NULL AS VARCHAR) AS label, CASE w.widget_id "
                f"WHEN 'kpi_venta_total' THEN k.a WHEN 'kpi_registros' THEN k.b WHEN 'kpi_precio_promedio' "
                f"THEN k.c WHEN 'kpi_venta_maxima' THEN k.d ELSE k.e END AS value FROM ({kpis}) w, ({agg}) k")

    def top(widget: str, label: str, value: str) -> str:
        return (f"SELECT '{widget}' AS widget_id, position, label, CAST(value AS DOUBLE) AS value "
                f"FROM ({_top_sql(label, value, 10, scope).replace('WITH ' + _TYPED + ', ', 'WITH ')})")

    trend = (f"SELECT 'chart_tendencia_diaria' AS widget_id, row_number() OVER (ORDER BY label) AS position, "
             f"label, value FROM (SELECT strftime(apertura_ts, '%Y-%m-%d') AS label, sum(total_num) AS value "
             f"FROM typed WHERE {scope} AND apertura_ts IS NOT NULL GROUP BY 1)")
    return (f"WITH {_TYPED} {kpi_rows} UNION ALL {top('chart_top_productos', 'producto', 'sum(total_num)')} "
            f"UNION ALL {trend} UNION ALL {top('chart_subtotal_por_grupo', 'grupo', 'sum(subtotal_num)')} "
            f"UNION ALL {top('chart_clasificacion', 'clasificacion', 'count(*)')}")


PRODUCT_DASHBOARD_SQL = _dashboard_sql(_MAY)
