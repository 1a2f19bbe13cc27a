"""Reports on the exports themselves: late lines, uncovered days, wrong declarations, forced types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.dates import parse_timestamp
from sparkboard.jobs import common
from sparkboard.operators import export_checks, usage
from sparkboard.sources import exports, raw_text
from sparkboard.specs import Chart, Dashboard, DateRange, Kpi

#: A ticket dashboard that uses columns in ways their text may not serve.
TICKET_USES = Dashboard(
    "ticket_uses", date_range=DateRange("apertura"),
    kpis=(Kpi("sales", " TOTAL ", "sum"), Kpi("paid", "pagado", "avg"), Kpi("branches", "empresa", "count"), Kpi("latest", "apertura", "max")),
    charts=(Chart("party_cancelled", "scatter", "personas", "cancelado"),))


def _raw_lines(spark: SparkSession, base_dir: str) -> raw_text.SplitLines:
    return raw_text.split_lines(exports.read_table(spark, base_dir, "export_text"), exports.read_table(spark, base_dir, "export_files"))


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files with lines dated before their requested period, split or still raw."""
    files = exports.read_table(spark, base_dir, "export_files")
    lines = raw_text.wide_lines(_raw_lines(spark, base_dir), files, ["apertura"]).select("export_id", "apertura")
    for name in ("product_lines", "ticket_rows"):
        lines = lines.unionByName(exports.read_table(spark, base_dir, name).select("export_id", "apertura"))
    return export_checks.late_lines(lines, files)


def export_period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days of each requested branch and period, and whether any lines cover them."""
    files = exports.read_table(spark, base_dir, "export_files")

    def days(name: str) -> DataFrame:
        lines = exports.read_table(spark, base_dir, name).select("export_id", "apertura").join(exports.file_settings(files), "export_id", "left")
        day = F.to_date(parse_timestamp("`apertura`", "coalesce(`dayfirst`, true)"))
        return lines.groupBy("export_id", day.alias("day")).agg(F.count("*").alias("n")).where("day is not null")

    return export_checks.period_coverage(exports.read_table(spark, base_dir, "export_requests"), files,
                                         {"product_rows": days("product_lines"), "ticket_rows": days("ticket_rows")})


def misdeclared_export_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose cells contradict their declared decimal mark or day/month order."""
    cells = _raw_lines(spark, base_dir).rows.select("export_id", F.explode("cells").alias("cell"))
    for name, columns in (("product_lines", exports.PRODUCT_TEXT_COLUMNS), ("ticket_rows", exports.TICKET_TEXT_COLUMNS)):
        lines = exports.read_table(spark, base_dir, name)
        cells = cells.unionByName(lines.select("export_id", F.explode(F.array(*columns)).alias("cell")))
    return export_checks.format_conflicts(cells, exports.read_table(spark, base_dir, "export_files"))


def ticket_types_by_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticket columns' types by vote and by use, and the cells that the forced type cannot read."""
    files = exports.file_settings(exports.read_table(spark, base_dir, "export_files"))
    lines = exports.read_table(spark, base_dir, "ticket_rows").join(files, "export_id", "left")
    return usage.types_by_usage(lines, exports.TICKET_TEXT_COLUMNS, TICKET_USES, "coalesce(`dayfirst`, true)", "coalesce(`decimal_mark`, '.')")


def _times_sql(table: str) -> str:
    return f"SELECT l.export_id, {common.sql_timestamp('l.apertura', 'f.dayfirst')} AS t FROM {table} l LEFT JOIN export_files f USING (export_id)"


_BRANCH_SQL = common.sql_match_key("branch")

# Reference SQL (DuckDB) for the tests, over tables registered under their names.
EXPORT_PERIOD_COVERAGE_SQL = (
    f"WITH a AS (SELECT DISTINCT {_BRANCH_SQL} AS branch, period_start::DATE AS period_start, period_end::DATE AS period_end, export_id FROM export_requests), "
    "d AS (SELECT DISTINCT branch, period_start, period_end, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day FROM a), "
    + ", ".join(f"{n} AS (SELECT export_id, t::DATE AS day, count(*) AS n FROM ({_times_sql(t)}) WHERE t IS NOT NULL GROUP BY 1, 2)"
                for n, t in (("p", "product_lines"), ("k", "ticket_rows")))
    + ", c AS (SELECT d.*, " + ", ".join(
        f"coalesce((SELECT sum(x.n) FROM a JOIN {n} x USING (export_id) WHERE a.branch = d.branch AND a.period_start = d.period_start "
        f"AND a.period_end = d.period_end AND x.day = d.day), 0)::BIGINT AS {name}" for n, name in (("p", "product_rows"), ("k", "ticket_rows")))
    + " FROM d) SELECT c.*, CASE WHEN product_rows + ticket_rows > 0 THEN 'covered' WHEN EXISTS (SELECT 1 FROM a JOIN export_files f USING (export_id) "
    "WHERE a.branch = c.branch AND a.period_start = c.period_start AND a.period_end = c.period_end AND NOT f.loaded) THEN 'pending' "
    "ELSE 'missing' END AS state FROM c")
TICKET_TYPES_BY_USAGE_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, l.{c} AS raw, f.dayfirst, coalesce(f.decimal_mark, '.') AS mark FROM ticket_rows l LEFT JOIN export_files f USING (export_id)"
        for c in exports.TICKET_TEXT_COLUMNS)
    + f"), p AS (SELECT column_name, raw, {common.sql_timestamp('raw', 'dayfirst')} AS ts, {common.sql_guessed_number('raw')} AS guessed, "
    f"{common.sql_declared_number('raw', 'mark')} AS num, coalesce(raw, '') NOT IN ('', ' ') AS filled, "
    f"{common.sql_strip_whitespace("coalesce(raw, '')")} <> '' AS shown FROM c), "
    "v AS (SELECT column_name, count(*) FILTER (filled) AS n, count(*) FILTER (filled AND ts IS NOT NULL) AS d, "
    "count(*) FILTER (filled AND guessed IS NOT NULL) AS g, count(*) FILTER (shown AND ts IS NULL) AS fd, "
    "count(*) FILTER (shown AND num IS NULL) AS fn FROM p GROUP BY 1), "
    "w AS (SELECT *, CASE WHEN d >= 0.6 * n AND n > 0 THEN 'date' WHEN g >= 0.6 * n AND n > 0 THEN 'number' ELSE 'text' END AS voted_type FROM v), "
    "u AS (SELECT *, CASE WHEN voted_type = 'date' OR column_name = 'apertura' THEN 'date' WHEN voted_type = 'number' OR column_name IN "
    "('total', 'pagado', 'personas', 'cancelado') THEN 'number' ELSE 'text' END AS logical_type FROM w) "
    "SELECT column_name, voted_type, logical_type, CASE logical_type WHEN 'date' THEN fd WHEN 'number' THEN fn ELSE 0 END AS failed FROM u")
