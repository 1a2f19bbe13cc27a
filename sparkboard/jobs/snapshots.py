"""Jobs over the typed ticket Parquet export (``ticket_snapshots``).

This export is already typed, so logical types come from the stored types:
integers, decimals and doubles are numbers, timestamps are dates, and
strings and booleans are text labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.dataset import logical_type_of, q
from sparkboard.functions.display import (format_currency, format_integer, format_number,
                                          json_safe_double, json_safe_time)
from sparkboard.functions.numbers import exact_mean, exact_sum
from sparkboard.functions.text import category_label
from sparkboard.jobs import common
from sparkboard.jobs.common import snapshots
from sparkboard.plans import shipped
from sparkboard.plans.dashboard import run_dashboard
from sparkboard.sources import exports


def scan_snapshots_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored columns plus every measure as a double for dashboard use."""
    typed = exports.snapshot_measures(snapshots(spark, base_dir).df)
    return typed.select("folio", "empresa", "apertura", "cierre", "personas", "subtotal", "total",
                        "pagado", "cancelado", *[f"{m}_num" for m in exports.SNAPSHOT_MEASURES])


def sanitize_snapshot_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON-safe projection: amounts as finite doubles, times as ISO text."""
    df = snapshots(spark, base_dir).df
    return df.select(
        "folio", "empresa",
        json_safe_time(F.col("apertura")).alias("apertura_text"),
        json_safe_time(F.col("cierre")).alias("cierre_text"),
        "personas",
        json_safe_double(F.col("totalarticulos")).alias("totalarticulos"),
        json_safe_double(F.col("subtotal")).alias("subtotal"),
        json_safe_double(F.col("totalimpuesto")).alias("totalimpuesto"),
        json_safe_double(F.col("total")).alias("total"),
        "pagado", "cancelado", "mesero",
    )


def format_branch_sales_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-branch KPI values with their es-MX display text."""
    df = snapshots(spark, base_dir).df
    per_branch = df.groupBy(category_label(F.col("empresa")).alias("label")).agg(
        exact_sum("CAST(total AS DOUBLE)").alias("total_sum"),
        F.count(F.lit(1)).alias("tickets"),
        exact_mean("CAST(personas AS DOUBLE)").alias("avg_party"),
    )
    return per_branch.select(
        "label", "total_sum", "tickets", "avg_party",
        format_currency(F.col("total_sum")).alias("total_text"),
        format_integer(F.col("tickets")).alias("tickets_text"),
        format_number(F.col("avg_party")).alias("avg_party_text"),
    )


def default_snapshot_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return default_snapshot_dashboard_result(spark, base_dir).values


def default_snapshot_dashboard_result(spark: SparkSession, base_dir: str):
    ds = snapshots(spark, base_dir)
    return run_dashboard(spark, ds, shipped.default_sales_dashboard(ds))


def profile_snapshot_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and logical type, row count and NULL count of every column, in one pass."""
    df = exports.read_table(spark, base_dir, "ticket_snapshots")
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(q(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("stored_type"),
        F.lit(logical_type_of(f.dataType)).alias("logical_type"),
        F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)])
    return counts.select("rows", F.explode(entries).alias("c")).select(
        "c.position", "c.column_name", "c.stored_type", "c.logical_type", "rows", "c.nulls")


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
SCAN_SNAPSHOTS_TYPED_SQL = (
    "SELECT folio, empresa, apertura, cierre, personas, subtotal, total, pagado, cancelado, "
    "CAST(personas AS DOUBLE) AS personas_num, CAST(totalarticulos AS DOUBLE) AS totalarticulos_num, "
    "CAST(subtotal AS DOUBLE) AS subtotal_num, CAST(totalimpuesto AS DOUBLE) AS totalimpuesto_num, "
    "CAST(total AS DOUBLE) AS total_num FROM ticket_snapshots")


def _iso_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN microsecond({c}) % 1000000 = 0 "
            f"THEN strftime({c}, '%Y-%m-%d %H:%M:%S') ELSE strftime({c}, '%Y-%m-%d %H:%M:%S.%f') END")


def _finite_sql(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


SANITIZE_SNAPSHOT_EXPORT_SQL = (
    f"SELECT folio, empresa, {_iso_sql('apertura')} AS apertura_text, {_iso_sql('cierre')} AS cierre_text, "
    f"personas, {_finite_sql('totalarticulos')} AS totalarticulos, {_finite_sql('subtotal')} AS subtotal, "
    f"{_finite_sql('totalimpuesto')} AS totalimpuesto, {_finite_sql('total')} AS total, pagado, cancelado, "
    f"mesero FROM ticket_snapshots")


def _money_sql(c: str, decimals: int) -> str:
    rounded = f"round(abs(CAST({c} AS DECIMAL(38,10))), {decimals})"
    body = f"format('{{:,.{decimals}f}}', CAST({rounded} AS DOUBLE))"
    return body, f"CASE WHEN {c} < 0 AND {rounded} <> 0 THEN '-' ELSE '' END"


def _display_sql(c: str, kind: str) -> str:
    if kind == "currency":
        body, sign = _money_sql(c, 2)
        return f"CASE WHEN {c} IS NULL THEN '-' ELSE {sign} || '$' || {body} END"
    if kind == "integer":
        body, sign = _money_sql(c, 0)
        return f"CASE WHEN {c} IS NULL THEN '-' ELSE {sign} || {body} END"
    whole_body, whole_sign = _money_sql(c, 0)
    frac_body, frac_sign = _money_sql(c, 2)
    return (f"CASE WHEN {c} IS NULL THEN '-' WHEN {c} = floor({c}) THEN {whole_sign} || {whole_body} "
            f"ELSE {frac_sign} || {frac_body} END")


FORMAT_BRANCH_SALES_DISPLAY_SQL = (
    "WITH g AS (SELECT " + common.sql_label("empresa") + " AS label, sum(CAST(total AS DOUBLE)) AS total_sum, "
    "count(*) AS tickets, avg(personas) AS avg_party FROM ticket_snapshots GROUP BY 1) "
    f"SELECT label, total_sum, tickets, avg_party, {_display_sql('total_sum', 'currency')} AS total_text, "
    f"{_display_sql('tickets', 'integer')} AS tickets_text, {_display_sql('avg_party', 'number')} AS avg_party_text "
    "FROM g")

_SNAPSHOT_TYPES = [("folio", "bigint", "number"), ("empresa", "string", "text"),
                   ("apertura", "timestamp_ntz", "date"), ("cierre", "timestamp_ntz", "date"),
                   ("personas", "int", "number"), ("totalarticulos", "double", "number"),
                   ("subtotal", "decimal(12,2)", "number"), ("totalimpuesto", "decimal(12,2)", "number"),
                   ("total", "decimal(12,2)", "number"), ("pagado", "boolean", "text"),
                   ("cancelado", "boolean", "text"), ("mesero", "string", "text")]
PROFILE_SNAPSHOT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS stored_type, '{k}' AS logical_type, "
    f"count(*) AS rows, count(*) - count({c}) AS nulls FROM ticket_snapshots"
    for i, (c, t, k) in enumerate(_SNAPSHOT_TYPES))


def _snapshot_top(widget: str, label: str, value: str) -> str:
    return (f"SELECT '{widget}' AS widget_id, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, label) AS INTEGER) "
            f"AS position, label, CAST(value AS DOUBLE) AS value FROM (SELECT {common.sql_label(label)} AS label, "
            f"{value} AS value FROM ticket_snapshots GROUP BY 1) ORDER BY value DESC NULLS LAST, label LIMIT 10")


DEFAULT_SNAPSHOT_DASHBOARD_SQL = " UNION ALL ".join(
    [f"SELECT '{w}' AS widget_id, 1 AS position, CAST(NULL AS VARCHAR) AS label, CAST(({e}) AS DOUBLE) AS value "
     f"FROM ticket_snapshots" for w, e in (
         ("kpi_venta_total", "sum(CAST(total AS DOUBLE))"), ("kpi_registros", "count(*)"),
         ("kpi_promedio_personas", "avg(personas)"), ("kpi_venta_maxima", "max(CAST(total AS DOUBLE))"),
         ("kpi_articulos_vendidos", "sum(totalarticulos)"))]
    + [f"({_snapshot_top(w, l, v)})" for w, l, v in (
        ("chart_venta_por_personas", "personas", "sum(CAST(total AS DOUBLE))"),
        ("chart_subtotal_personas", "personas", "sum(CAST(subtotal AS DOUBLE))"),
        ("chart_estado_pago", "pagado", "count(*)"))]
    + ["SELECT 'chart_tendencia_diaria', row_number() OVER (ORDER BY label), label, value FROM ("
       "SELECT strftime(apertura, '%Y-%m-%d') AS label, sum(CAST(total AS DOUBLE)) AS value "
       "FROM ticket_snapshots WHERE apertura IS NOT NULL GROUP BY 1)"])
