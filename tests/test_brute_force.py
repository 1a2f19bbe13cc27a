"""Jobs without reference SQL, checked against direct computations on the real tables."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from sparkboard.jobs import raw_exports, tickets, views
from sparkboard.jobs.common import products as product_dataset
from sparkboard.jobs.common import snapshots as snapshot_dataset
from sparkboard.jobs.common import tickets as ticket_dataset
from sparkboard.operators.filters import filter_dataset
from sparkboard.plans import saved_views
from sparkboard.sources import exports


def _python_split(line: str, delimiter: str) -> list[str]:
    return next(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True, strict=False))


def test_split_matches_a_csv_reader(spark, small_dir):
    files = {r["export_id"]: r["delimiter"] for r in
             exports.read_table(spark, small_dir, "export_files").select("export_id", "delimiter").collect()}
    lines = exports.read_table(spark, small_dir, "export_text").collect()
    expected_cells, expected_bad = set(), set()
    headers = {}
    for r in sorted(lines, key=lambda r: (r["export_id"], r["line_no"])):
        if r["export_id"] not in files or r["line"] == "":
            continue
        text = r["line"].lstrip("\ufeff") if r["line_no"] == 1 else r["line"]
        cells = _python_split(text, files[r["export_id"]])
        if r["line_no"] == 1:
            headers[r["export_id"]] = len(cells)
        elif len(cells) != headers.get(r["export_id"]):
            expected_bad.add((r["export_id"], r["line_no"]))
            continue
        expected_cells.update((r["export_id"], r["line_no"], i + 1, c) for i, c in enumerate(cells))
    got = {tuple(r) for r in raw_exports.split_raw_export_lines(spark, small_dir).collect()}
    bad = {(r["export_id"], r["line_no"]) for r in raw_exports.split_raw_export_quarantine(spark, small_dir).collect()}
    assert got == expected_cells
    assert bad == expected_bad


def _python_names(cells):
    out, seen = [], set()
    for i, cell in enumerate(cells):
        base = (cell or "").strip() or f"column_{i + 1}"
        name, k = base, 2
        while name.lower() in seen:
            name, k = f"{base}_{k}", k + 1
        out.append(name)
        seen.add(name.lower())
    return out


def test_header_names_match_a_direct_implementation(spark, data_root):
    path = os.path.join(data_root, "odd")
    files = exports.read_table(spark, path, "export_files").select("export_id", "header").collect()
    got = {}
    for r in raw_exports.normalize_export_headers(spark, path).collect():
        got.setdefault(r["export_id"], {})[r["position"]] = r["column_name"]
    for f in files:
        names = _python_names(f["header"])
        assert [got[f["export_id"]][i + 1] for i in range(len(names))] == names


def test_view_counts_equal_each_view_alone(spark, small_dir):
    counts = {r["view_id"]: (r["selected_rows"], r["total_rows"]) for r in
              views.saved_view_counts(spark, small_dir).collect()}
    catalogue = saved_views.load_views(exports.read_table(spark, small_dir, "saved_views"))
    sources = {"productos": product_dataset(spark, small_dir), "tickets": ticket_dataset(spark, small_dir),
               "snapshots": snapshot_dataset(spark, small_dir)}
    assert set(counts) == {v.view_id for v in catalogue}
    for view in catalogue:
        ds = sources[view.source_kind]
        alone = filter_dataset(ds, view.filters, view.date_range).df.count()
        assert counts[view.view_id] == (alone, ds.df.count()), view.view_id


def test_view_dashboards_equal_each_view_alone(spark, small_dir):
    from sparkboard.plans.dashboard import run_dashboard
    got = {}
    for r in views.saved_view_dashboards(spark, small_dir).collect():
        got.setdefault(r["view_id"], set()).add((r["widget_id"], r["position"], r["label"], r["value"]))
    catalogue = saved_views.load_views(exports.read_table(spark, small_dir, "saved_views"))
    for view in catalogue[:6]:
        ds = {"productos": product_dataset, "tickets": ticket_dataset,
              "snapshots": snapshot_dataset}[view.source_kind](spark, small_dir)
        board = saved_views.dashboard_for(view.source_kind, ds)
        board = type(board)(id=board.id, kpis=board.kpis, charts=board.charts, filters=view.filters,
                            date_range=view.date_range)
        alone = {(r["widget_id"], r["position"], r["label"], r["value"])
                 for r in run_dashboard(spark, ds, board).values.collect()}
        norm = lambda rows: {(w, p, l, None if v is None else round(v, 6)) for w, p, l, v in rows}
        assert norm(got.get(view.view_id, set())) == norm(alone), view.view_id


def test_filter_report_lists_every_filter(spark, small_dir):
    report = views.saved_view_filter_report(spark, small_dir).collect()
    catalogue = saved_views.load_views(exports.read_table(spark, small_dir, "saved_views"))
    assert len([r for r in report if r["item"] == "filter"]) == sum(len(v.filters) for v in catalogue)
    assert len([r for r in report if r["item"] == "range"]) == len(catalogue)
    assert {r["status"] for r in report} <= {"applied", "skipped", "ignored"}
    stack = tickets.filter_stack_report(spark, small_dir).collect()
    rows = exports.read_table(spark, small_dir, "ticket_rows").count()
    assert all((r["kept_rows"] == rows) == (r["status"] != "applied") for r in stack)
    stacked = {r["column_requested"]: r["status"] for r in stack}
    assert stacked == {"pagado": "applied", "total": "applied", "sucursal": "skipped",
                       "personas": "ignored", "empresa": "skipped"}


def test_converted_cells_keep_their_text(spark, small_dir):
    converted = raw_exports.convert_raw_exports(spark, small_dir)
    cells = raw_exports.split_raw_export_lines(spark, small_dir).where(F.col("line_no") > 1)
    assert converted.count() == cells.count()
    numbers = converted.where(F.col("logical_type") == "number")
    assert numbers.where(F.col("date_value").isNotNull()).count() == 0
    types = {r["logical_type"] for r in raw_exports.infer_export_column_types(spark, small_dir).collect()}
    assert types <= {"date", "number", "text"}
