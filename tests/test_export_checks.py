"""Reports on exports, on small made-up files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from sparkboard.jobs import raw_exports
from sparkboard.operators import export_checks, usage
from sparkboard.sources import raw_text
from sparkboard.specs import Chart, Dashboard, DateRange, Kpi

FILES = ("export_id bigint, file_name string, delimiter string, decimal_mark string, dayfirst boolean, "
         "period_start timestamp_ntz, header array<string>, loaded boolean")
MARCH = datetime(2025, 3, 1)


def catalogue(spark):
    return spark.createDataFrame([
        (1, "a", ";", ",", True, MARCH, ["Total", "APERTURA", "total"], True),
        (2, "b", ";", ",", True, None, ["apertura"], False),
        (3, "c", ";", ".", False, MARCH, [], True)], FILES)


def test_wide_lines_take_cells_by_header_name(spark):
    text = spark.createDataFrame([(1, 1, "Total;APERTURA;total"), (1, 2, "5;01/03/2025;6"), (1, 3, "short"), (1, 4, ";;")],
                                 "export_id bigint, line_no int, line string")
    wide = raw_text.wide_lines(raw_text.split_lines(text, catalogue(spark)), catalogue(spark), ["total", "apertura", "mesero"])
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 1, "5", "01/03/2025", None), (1, 3, "", "", None)]


def test_late_lines(spark):
    lines = spark.createDataFrame([(1, "28/02/2025"), (1, "28/02/2025"), (1, "01/03/2025"), (1, "sin fecha"), (1, None),
                                   (2, "01/01/2020"), (3, "03/04/2025"), (9, "01/01/2020")], "export_id bigint, apertura string")
    assert [tuple(r) for r in export_checks.late_lines(lines, catalogue(spark)).collect()] == [(1, "a", 5, 2, datetime(2025, 2, 28))]


def test_coverage_shows_days_without_lines(spark):
    requests = spark.createDataFrame([
        (" Norte ", MARCH, datetime(2025, 3, 3), 1), ("NORTE", MARCH, datetime(2025, 3, 3), 1), ("norte", MARCH, datetime(2025, 3, 3), 3),
        ("sur", MARCH, MARCH, 2), ("este", MARCH, MARCH, None)], "branch string, period_start timestamp_ntz, period_end timestamp_ntz, export_id bigint")

    def days(rows):
        return spark.createDataFrame(rows, "export_id bigint, day date, n bigint")
    found = export_checks.period_coverage(requests, catalogue(spark), {
        "products": days([(1, date(2025, 3, 1), 4), (3, date(2025, 3, 1), 1), (1, date(2025, 4, 1), 9)]), "tickets": days([(3, date(2025, 3, 3), 2)])})
    assert sorted((r.branch, r.day.day, r.products, r.tickets, r.state) for r in found.collect()) == [
        ("este", 1, 0, 0, "missing"), ("norte", 1, 5, 0, "covered"), ("norte", 2, 0, 0, "missing"), ("norte", 3, 0, 2, "covered"), ("sur", 1, 0, 0, "pending")]


def test_cells_vote_against_the_declared_format(spark):
    cells = [(1, c) for c in ("1,234.50", "(7.5)", " 8.25 ", "1.234", "9,99", "1,2,3", "x.5", None, "", "12/31/2025", "01/13/2025 09:00", "31-12-2025",
                              "05/06/2025", "2025-12-31", "30/02/2025")] + [(2, "1.234,5"), (2, "25/12/2025")]
    found = export_checks.format_conflicts(spark.createDataFrame(cells, "export_id bigint, cell string"), catalogue(spark))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 3, 1, 2, True, True), (2, 1, 0, 1, 0, False, False), (3, 0, 0, 0, 0, False, False)]


def test_types_follow_use(spark):
    board = Dashboard("d", kpis=(Kpi("a", " TOTAL ", "sum"), Kpi("b", "day", "max"), Kpi("c", "name", "count")),
                      charts=(Chart("e", "scatter", "party", "flag"),), date_range=DateRange("Day"))
    assert usage.used_types(board) == {"total": "number", "day": "date", "party": "number", "flag": "number"}
    rows = [("5,5", "01/02/2025", "x", "S"), ("n/d", "soon", "1", " \t"), (None, "never", "2", None)]
    df = spark.createDataFrame(rows, "total string, day string, name string, flag string").withColumn("mark", F.lit(","))
    found = usage.types_by_usage(df, ["total", "day", "name", "flag"], board, "true", "mark")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("day", "text", "date", 2), ("flag", "text", "number", 1), ("name", "number", "number", 1), ("total", "text", "number", 1)]


def test_formats_are_looked_for_in_likely_cells_only(spark):
    cells = spark.createDataFrame([(1, "a long name - with no amount, no date.")], "export_id bigint, cell string")
    plan = export_checks.format_conflicts(cells, catalogue(spark))._jdf.queryExecution().optimizedPlan().toString()
    # One test of the text for amounts and one for dates stand in the filter, before anything is parsed.
    assert [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line and "regexp_extract" not in line]


def test_an_export_is_written_as_one_file(spark, tmp_path):
    """Made-up raw files whose lines lie in several partitions."""
    text = [(i, n, "total;apertura" if n == 1 else f"{n};0{n}/01/2025") for i in (1, 2) for n in range(1, 9)]
    lines = spark.createDataFrame(text, "export_id bigint, line_no int, line string").repartition(5)
    lines.write.parquet(f"{tmp_path}/export_text.parquet")
    files = catalogue(spark).withColumns({n: F.lit(None).cast(t) for n, t in (
        ("source_kind", "string"), ("encoding", "string"), ("period_end", "timestamp_ntz"), ("modified_at", "timestamp_ntz"), ("size_bytes", "bigint"))})
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    read = raw_exports.convert_raw_exports(spark, str(tmp_path))
    assert read.count() == 28
    assert len(read.inputFiles()) == 2
