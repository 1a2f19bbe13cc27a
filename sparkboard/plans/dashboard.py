"""Evaluate a whole dashboard over one filtered table.

Plan shape, for KPIs and the category, composition and trend charts:

1. one scan with the shared filter;
2. each row becomes one ``(widget_id, label, measure)`` entry per widget
   (``explode`` of a small array; trend entries only for rows with a time);
3. one ``groupBy(widget_id, label)``, partially aggregated before its
   shuffle, computes row count, value count, exact sum, min and max;
4. one ranking window keeps the top N per widget. Its partition key also
   separates trend buckets, so the limit is a literal and Spark inserts a
   group limit before the shuffle: at most N rows per widget and partition
   move, however many categories there are.

KPI widgets also get one empty entry each from a small local relation, so a
KPI over no rows still has a row (count 0, other aggregates NULL).

Scatter charts and the detail table are row selections in file or sort
order; each is a ``TakeOrderedAndProject`` over the same filtered scan.
A widget that names a missing or wrongly typed column is reported in
``errors`` and the others still run.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.functions import sqltext
from sparkboard.functions.dates import BUCKET_FORMATS
from sparkboard.functions.numbers import exact_sum
from sparkboard.functions.sqltext import text
from sparkboard.operators import browse, measures
from sparkboard.operators.filters import FilterPlan, plan_filters
from sparkboard.specs import (AGGREGATIONS, Chart, Dashboard, DateRange, Filter, Kpi, count_or,
                              DEFAULT_TOP_N)

VALUES_SCHEMA = "widget_id string, position int, label string, value double"


@dataclass
class DashboardResult:
    """Lazy outputs of one dashboard run.

    ``values`` is the long (widget_id, position, label, value) table of KPIs
    and charts; ``table`` is the detail table page; ``errors`` lists
    (widget_id, message) for widgets that could not run.
    """

    values: DataFrame
    table: DataFrame | None
    errors: list[tuple[str, str]] = field(default_factory=list)
    filters: FilterPlan | None = None


@dataclass(frozen=True)
class _Series:
    """One aggregated widget, with its label, measure and guard as SQL text."""

    widget_id: str
    kind: str  # kpi, top or trend
    aggregation: str
    label: str | None
    measure: str | None
    limit: int | None
    guard: str | None = None


def _check_aggregation(name: str) -> str:
    agg = str(name or "").strip().lower()
    if agg not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {name!r}")
    return agg


def _measure(ds: Dataset, column: str | None, aggregation: str) -> str | None:
    if aggregation == "count":
        return None
    return measures.number_sql(ds, column, aggregation)


def _kpi_series(ds: Dataset, kpi: Kpi) -> _Series:
    agg = _check_aggregation(kpi.aggregation)
    if agg == "count" and ds.resolve(kpi.column) is None:
        raise ValueError(f"unknown column {kpi.column!r}")
    return _Series(kpi.id, "kpi", agg, None, _measure(ds, kpi.column, agg), 1)


def _chart_series(ds: Dataset, chart: Chart) -> _Series:
    agg = _check_aggregation(chart.aggregation)
    mode = str(chart.mode or "").strip().lower()
    if mode == "tendencia":
        d = ds.resolve(chart.date_column)
        if d is None or ds.kind(d) != "date":
            raise ValueError(f"{chart.date_column!r} is not a date column")
        ts = ds.ts_sql(d)
        pattern = BUCKET_FORMATS.get(str(chart.granularity or "").strip().lower(), BUCKET_FORMATS["day"])
        return _Series(chart.id, "trend", agg, f"date_format({ts}, {text(pattern)})",
                       _measure(ds, chart.y_column, agg), None, f"{ts} IS NOT NULL")
    if mode in ("categorias", "composicion"):
        x = ds.resolve(chart.x_column)
        if x is None:
            raise ValueError(f"unknown column {chart.x_column!r}")
        n = count_or(chart.top_n, DEFAULT_TOP_N)
        return _Series(chart.id, "top", agg, ds.label_sql(x), _measure(ds, chart.y_column, agg), n)
    raise ValueError(f"unknown chart mode {chart.mode!r}")


_VALUES = {
    "count": "CAST(rows AS DOUBLE)",
    "sum": "total",
    "avg": "try_divide(total, n)",
    "min": "low",
    "max": "high",
}


def _case(series: list[_Series], pick) -> str:
    return "CASE widget_id " + " ".join(f"WHEN {text(s.widget_id)} THEN {pick(s)}" for s in series) + " END"


def _entry(s: _Series, group: str | None = None, real: bool = True, group_value=None) -> str:
    fields = []
    if group:
        fields.append(f"{text(group)}, CAST({'NULL' if group_value is None else group_value} AS BIGINT)")
    fields += [f"'widget_id', {text(s.widget_id)}",
               f"'label', CAST({s.label if real and s.label else 'NULL'} AS STRING)",
               f"'m', CAST({s.measure if real and s.measure else 'NULL'} AS DOUBLE)",
               f"'real', {'true' if real else 'false'}"]
    entry = "named_struct(" + ", ".join(fields) + ")"
    return f"CASE WHEN {s.guard} THEN {entry} END" if real and s.guard else entry


def series_values(spark: SparkSession, df: DataFrame, series: list[_Series],
                  group: str | None = None, groups: list | None = None) -> DataFrame:
    """KPI and chart values of many widgets in one aggregation pass.

    With ``group``, every widget is computed per value of that column (for
    example one dashboard per saved view); ``groups`` lists the values that
    must get KPI rows even when they select no row. Expressions are written
    as SQL text, so a plan of many widgets is built in a few calls.
    """
    keys = [group] if group else []
    schema = VALUES_SCHEMA if not group else f"{group} bigint, " + VALUES_SCHEMA
    if not series:
        return spark.createDataFrame([], schema)
    entries = F.expr("explode(array(" + ", ".join(_entry(s) for s in series) + "))")
    rows = df.select(*keys, entries.alias("e")).where(F.col("e").isNotNull()).select(*keys, "e.*")
    kpis = [s for s in series if s.kind == "kpi"]
    if kpis:
        # one empty entry per KPI (and group), so a KPI over no rows still has a row
        blanks = [_entry(s, group, False, g) for g in (groups or [None]) for s in kpis]
        rows = rows.unionByName(spark.range(1).select(F.expr("inline(array(" + ", ".join(blanks) + "))")))
    return _ranked(rows.groupBy(*keys, "widget_id", "label").agg(*_measures()), series, keys)


def _measures() -> list:
    """What is kept of the rows of one widget and label: enough for any aggregation."""
    return [F.expr("count_if(real)").alias("rows"), F.expr("count(m)").alias("n"), exact_sum("m").alias("total"),
            F.expr("min(m)").alias("low"), F.expr("max(m)").alias("high")]


def tagged_series_values(spark: SparkSession, df: DataFrame, series: list[_Series], tags: str, group: str,
                         groups: list) -> DataFrame:
    """``series_values`` for rows that belong to several groups at once, listed in the array ``tags``.

    Rows with the same tags are added up together first, and only these sums are
    copied to each group. Sums may differ in the last digit from one pass over a group.
    """
    if not series:
        return spark.createDataFrame([], f"{group} bigint, " + VALUES_SCHEMA)
    entries = F.expr("explode(array(" + ", ".join(_entry(s) for s in series) + "))")
    rows = df.where(F.size(tags) > 0).select(tags, entries.alias("e")).where(F.col("e").isNotNull()).select(tags, "e.*")
    sums = rows.groupBy(tags, "widget_id", "label").agg(*_measures()).withColumn(group, F.explode(tags)).drop(tags)
    # a KPI over no rows still has a row in each group
    blanks = spark.createDataFrame([(g, s.widget_id) for g in groups for s in series if s.kind == "kpi"], f"{group} bigint, widget_id string")
    sums = sums.unionByName(blanks.withColumns({"rows": F.lit(0).cast("bigint"), "n": F.lit(0).cast("bigint")}), allowMissingColumns=True)
    grouped = sums.groupBy(group, "widget_id", "label").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    return _ranked(grouped, series, [group])


def _ranked(grouped: DataFrame, series: list[_Series], keys: list[str]) -> DataFrame:
    """The widgets' values from their sums, cut to each widget's limit and numbered."""
    valued = grouped.select(*keys, "widget_id", "label",
                            F.expr(_case(series, lambda s: _VALUES[s.aggregation])).alias("value"))
    trend_ids = [s.widget_id for s in series if s.kind == "trend"]
    is_trend = ("widget_id IN (" + ", ".join(text(t) for t in trend_ids) + ")") if trend_ids else "false"
    by = ", ".join([sqltext.name(k) for k in keys] + ["widget_id"])
    # Trend buckets each get their own window partition (rank 1) so one
    # literal limit can serve every top-N widget.
    rank = F.expr(f"row_number() OVER (PARTITION BY {by}, CASE WHEN {is_trend} THEN label END "
                  f"ORDER BY value DESC NULLS LAST, label ASC)")
    most = max((s.limit for s in series if s.limit is not None), default=1)
    limited = valued.withColumn("_rank", rank).where(F.col("_rank") <= most)
    position = F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY CASE WHEN NOT ({is_trend}) THEN value END "
                      f"DESC NULLS LAST, label ASC)")
    limit = F.expr(_case(series, lambda s: str(s.limit if s.limit is not None else 2**31 - 1)))
    return (limited.withColumn("position", position).where(F.col("position") <= limit)
            .select(*keys, "widget_id", F.col("position").cast("int"), "label", "value"))


def dashboard_series(ds: Dataset, dashboard: Dashboard) -> tuple[list[_Series], list[tuple[str, str]]]:
    """The aggregated widgets of a dashboard and the errors of those that cannot run.

    Scatter charts, tables and charts with their own filters are left out.
    """
    series: list[_Series] = []
    errors: list[tuple[str, str]] = []
    for kpi in dashboard.kpis:
        try:
            series.append(_kpi_series(ds, kpi))
        except ValueError as exc:
            errors.append((kpi.id, str(exc)))
    for chart in dashboard.charts:
        if str(chart.mode).strip().lower() == "scatter" or chart.filters:
            continue
        try:
            series.append(_chart_series(ds, chart))
        except ValueError as exc:
            errors.append((chart.id, str(exc)))
    return series, errors


def _scatter_values(ds: Dataset, chart: Chart) -> DataFrame:
    points = measures.scatter_points(ds, chart.x_column, chart.y_column, chart.point_limit)
    return points.select(F.lit(chart.id).alias("widget_id"), "position",
                         F.col("x").cast("string").alias("label"), F.col("y").alias("value"))


def with_request(template: Dashboard, filters: tuple[Filter, ...] = (), date_range: DateRange | None = None,
                 scope: DateRange | None = None) -> Dashboard:
    """``template`` narrowed by a caller's request.

    The request's filters join the template's. Range column, start, end and
    on/off switch each come from the request, else the template, else ``scope``.
    """
    ranges = [r for r in (date_range, template.date_range, scope) if r is not None]

    def first(part: str) -> str | None:
        return next((getattr(r, part) for r in ranges if str(getattr(r, part) or "").strip()), None)

    enabled = next((r.enabled for r in ranges if r.enabled is not None), None)
    return replace(template, filters=template.filters + tuple(filters),
                   date_range=DateRange(first("column"), first("start"), first("end"), enabled))


def values_and_errors(spark: SparkSession, result: DashboardResult) -> DataFrame:
    """The values with ``valid`` true, and one row without a value and ``valid`` false per unusable widget."""
    failed = spark.createDataFrame([(widget, 1, None, None, False) for widget, _ in result.errors],
                                   VALUES_SCHEMA + ", valid boolean")
    return result.values.withColumn("valid", F.lit(True)).unionByName(failed)


def run_dashboard(spark: SparkSession, ds: Dataset, dashboard: Dashboard,
                  dayfirst: bool = True, table_page: int = 1) -> DashboardResult:
    """Evaluates every widget of ``dashboard`` over ``ds`` under one shared filter."""
    ids = dashboard.widget_ids()
    if len(ids) != len(set(ids)):
        raise ValueError("widget ids must be unique")
    plan = plan_filters(ds, dashboard.filters, dashboard.date_range, dayfirst)
    scoped = ds.with_df(plan.apply(ds.df))
    errors: list[tuple[str, str]] = []
    series: list[_Series] = []
    extra: list[DataFrame] = []
    for kpi in dashboard.kpis:
        try:
            series.append(_kpi_series(scoped, kpi))
        except ValueError as exc:
            errors.append((kpi.id, str(exc)))
    for chart in dashboard.charts:
        try:
            if str(chart.mode).strip().lower() == "scatter":
                extra.append(_scatter_values(scoped, chart))
            elif chart.filters:
                # a chart with filters of its own gets its own pass
                own = scoped.with_df(plan_filters(scoped, chart.filters, None, dayfirst).apply(scoped.df))
                extra.append(series_values(spark, own.df, [_chart_series(own, chart)]))
            else:
                series.append(_chart_series(scoped, chart))
        except ValueError as exc:
            errors.append((chart.id, str(exc)))
    values = series_values(spark, scoped.df, series)
    for part in extra:
        values = values.unionByName(part)
    table = None
    if dashboard.table is not None:
        t = dashboard.table
        table_ds = scoped
        if t.filters:
            table_ds = scoped.with_df(plan_filters(scoped, t.filters, None, dayfirst).apply(scoped.df))
        try:
            table = browse.table_page(table_ds, t.columns, t.sort_by, t.sort_dir, table_page, t.limit)
        except ValueError as exc:
            errors.append((t.id, str(exc)))
    return DashboardResult(values, table, errors, plan)
