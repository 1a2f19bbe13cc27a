"""Sales histories over all exports, and what they show about missing or doubled exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.functions.text import match_key
from sparkboard.jobs import common
from sparkboard.operators.history import current_lines, like_for_like, one_export_per_day
from sparkboard.session import new_work_dir
from sparkboard.sources import exports

HISTORY_COLUMNS = ["export_id", "row_no", "match_key", "apertura_ts", "total_num"]


def _branch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The branch that asked for each export: that of the earliest request naming it."""
    requests = exports.read_table(spark, base_dir, "export_requests").where("export_id is not null")
    return requests.groupBy("export_id").agg(match_key(F.min_by("branch", "request_id")).alias("match_key"))


def _typed_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ticket lines, typed once and written; the history and the undated lines both read them."""
    files = exports.read_table(spark, base_dir, "export_files")
    lines = current_lines(exports.read_table(spark, base_dir, "ticket_rows"), files)
    typed = exports.typed_ticket_rows(lines, files).withColumn("match_key", match_key(F.col("empresa")))
    return exports.materialize(typed, new_work_dir(spark, "current_tickets"))


def _typed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product lines of exports that a request names, with the branch that asked for them."""
    files = exports.read_table(spark, base_dir, "export_files")
    lines = current_lines(exports.read_table(spark, base_dir, "product_lines"), files)
    return exports.typed_product_lines(lines, files).join(_branch_requests(spark, base_dir), "export_id")


def ticket_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ticket lines with no branch's day counted twice, written as a table by month."""
    files = exports.read_table(spark, base_dir, "export_files")
    history = one_export_per_day(_typed_tickets(spark, base_dir).select(*HISTORY_COLUMNS), files)
    by_month = history.withColumn("month", F.date_format("apertura_ts", "yyyy-MM")).repartition("month", F.pmod("export_id", F.lit(16)))
    return exports.materialize(by_month, new_work_dir(spark, "ticket_sales_history"), ["month"]).drop("month")


def ticket_sales_undated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ticket lines whose opening time does not parse, with their original text."""
    undated = _typed_tickets(spark, base_dir).where("apertura_ts is null")
    return undated.select("export_id", "row_no", "empresa", "apertura", "total")


def reconcile_product_ticket_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket and product sales of each branch and day next to each other.

    Both sides are added up before they meet, so only one row per branch and day
    is joined. A day that one side lacks has a null total and a count of 0 there.
    """
    files = exports.read_table(spark, base_dir, "export_files")

    def daily(lines: DataFrame, name: str) -> DataFrame:
        history = one_export_per_day(lines.select(*HISTORY_COLUMNS), files)
        return history.groupBy(F.col("match_key").alias("branch"), F.to_date("apertura_ts").alias("day")).agg(
            F.count("*").alias(f"{name}_count"), F.sum("total_num").alias(f"{name}_total"))

    both = daily(_typed_tickets(spark, base_dir), "ticket").join(daily(_typed_products(spark, base_dir), "product"), ["branch", "day"], "full")
    count = {n: F.coalesce(n, F.lit(0)).alias(n) for n in ("ticket_count", "product_count")}
    return both.select("branch", "day", count["ticket_count"], "ticket_total", count["product_count"], "product_total",
                       (F.col("ticket_total") - F.col("product_total")).alias("difference"))


def like_for_like_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's monthly ticket sales and those a year earlier, over days that both years cover."""
    return like_for_like(ticket_sales_history(spark, base_dir))


def _history_sql(typed: str, branch: str, requests: str = "") -> str:
    """DuckDB SQL of ``one_export_per_day`` over the current lines of ``typed``."""
    return (f"SELECT export_id, row_no, match_key, apertura_ts, total_num, late FROM (SELECT *, first_value(CASE WHEN NOT late THEN export_id END) "
            "OVER (PARTITION BY match_key, apertura_ts::DATE ORDER BY late, modified_at DESC, export_id DESC) AS speaker FROM ("
            f"SELECT DISTINCT ON (t.export_id, t.row_no) t.export_id, t.row_no, {branch} AS match_key, t.apertura_ts, t.total_num, f.modified_at, "
            "coalesce(t.apertura_ts < f.period_start, false) OR coalesce(t.apertura_ts > f.period_end, false) AS late "
            f"FROM ({typed}) t JOIN export_files f ON t.export_id = f.export_id {requests} WHERE t.apertura_ts IS NOT NULL AND t.export_id IN "
            "(SELECT arg_max(export_id, (modified_at, export_id)) FROM export_files GROUP BY file_name))) "
            "WHERE late OR export_id = speaker")


# Reference SQL (DuckDB) for the tests, over tables registered under their names.
TICKET_SALES_HISTORY_SQL = _history_sql(common.TYPED_TICKET_ROWS_SQL, common.sql_match_key("t.empresa"))
LIKE_FOR_LIKE_SALES_SQL = (
    f"WITH d AS (SELECT match_key AS branch, apertura_ts::DATE AS day, count(*) AS n, sum(total_num) AS s FROM ({TICKET_SALES_HISTORY_SQL}) "
    "GROUP BY 1, 2 HAVING bool_or(NOT late)) "
    "SELECT a.branch, strftime(a.day, '%Y-%m') AS month, count(*) AS days, sum(a.n)::BIGINT AS tickets, sum(a.s) AS total, "
    "sum(b.n)::BIGINT AS previous_tickets, sum(b.s) AS previous_total, CASE WHEN sum(b.s) > 0 THEN sum(a.s) / sum(b.s) END AS ratio "
    "FROM d a JOIN d b ON a.branch = b.branch AND year(a.day) = year(b.day) + 1 AND month(a.day) = month(b.day) AND day(a.day) = day(b.day) GROUP BY 1, 2")
RECONCILE_PRODUCT_TICKET_SALES_SQL = (
    "WITH r AS (SELECT export_id AS of_export, arg_min(branch, request_id) AS branch FROM export_requests WHERE export_id IS NOT NULL GROUP BY 1), "
    f"t AS (SELECT match_key AS branch, apertura_ts::DATE AS day, count(*) AS n, sum(total_num) AS s FROM ({TICKET_SALES_HISTORY_SQL}) GROUP BY 1, 2), "
    "p AS (SELECT match_key AS branch, apertura_ts::DATE AS day, count(*) AS n, sum(total_num) AS s FROM ("
    + _history_sql(common.TYPED_PRODUCT_LINES_SQL, common.sql_match_key("r.branch"), "JOIN r ON r.of_export = t.export_id") + ") GROUP BY 1, 2) "
    "SELECT coalesce(t.branch, p.branch) AS branch, coalesce(t.day, p.day) AS day, coalesce(t.n, 0) AS ticket_count, t.s AS ticket_total, "
    "coalesce(p.n, 0) AS product_count, p.s AS product_total, t.s - p.s AS difference "
    "FROM t FULL JOIN p ON t.branch = p.branch AND t.day = p.day")
