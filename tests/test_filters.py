"""Filter, aggregate and sort semantics on a few hand-made rows with odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_declared
from sparkboard.operators import browse, measures
from sparkboard.operators.filters import IGNORED, SKIPPED, filter_dataset, plan_filters
from sparkboard.specs import DateRange, Filter

# Rows made up for the test: decimal comma, day-first dates; ties break on id.
EDGE_ROWS = [
    (1, "Cafe", "10,5", "01/05/2025 09:00"),
    (2, " cafe ", "1.000,00", "31/05/2025 23:59:59"),
    (3, "Te", "(2,5)", "01/06/2025"),
    (4, None, "n/d", "sin fecha"),
    (5, "  ", None, None),
    (6, "Te", "4", "01/05/2025"),
]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, "id int, cat string, amount string, opened string")
    df = df.withColumns({"amount_num": parse_number_declared("amount", ","),
                         "opened_ts": parse_timestamp("opened", True)})
    kinds = {"id": "number", "cat": "text", "amount": "number", "opened": "date"}
    return Dataset(df, kinds, {"amount": "amount_num", "opened": "opened_ts"}, ("id",))


def ids(ds):
    return sorted(r["id"] for r in ds.df.select("id").collect())


@pytest.mark.parametrize("flt, expected", [
    (Filter("cat", "eq", "CAFE"), [1, 2]),
    (Filter("cat", "contains", "af"), [1, 2]),
    (Filter("cat", "neq", "cafe"), [3, 4, 5, 6]),
    (Filter("cat", "in", values=("te", "cafe")), [1, 2, 3, 6]),
    (Filter("cat", "gt", "te"), [3, 6]),
    (Filter("amount", "neq", "4"), [1, 2, 3]),
    (Filter("amount", "gt", "10,4"), [1, 2]),
    (Filter("amount", "contains", "1"), [1, 2, 3, 4, 5, 6]),
    (Filter("opened", "eq", "01/05/2025"), [6]),
    (Filter("opened", "lte", "31/05/2025"), [1, 6]),
    (Filter("AMOUNT ", "in", values=("4", "x", "10,5")), [1, 6]),
    (Filter("nope", "eq", "x"), [1, 2, 3, 4, 5, 6]),
    (Filter("cat", "eq", ""), [1, 2, 3, 4, 5, 6]),
    (Filter("amount", "gt", "abc"), [1, 2, 3, 4, 5, 6]),
])
def test_filters(edge, flt, expected):
    assert ids(filter_dataset(edge, (flt,))) == expected


def test_range_end_covers_the_whole_day(edge):
    assert ids(filter_dataset(edge, (), DateRange("opened", "01/05/2025", "31/05/2025"))) == [1, 2, 6]
    assert ids(filter_dataset(edge, (), DateRange("opened", "01/05/2025", "31/05/2025 23:59:58"))) == [1, 6]
    assert ids(filter_dataset(edge, (), DateRange("unknown", None, "31/05/2025"))) == [1, 2, 6]
    assert ids(filter_dataset(edge, (), DateRange("opened", "01/05/2025", "31/05/2025", False))) == [1, 2, 3, 4, 5, 6]


def test_filter_outcomes_are_reported(edge):
    plan = plan_filters(edge, (Filter("nope", "eq", "x"), Filter("amount", "contains", "1"),
                               Filter("amount", "gt", "abc"), Filter("cat", "eq", ""),
                               Filter("cat", None, "te")))
    statuses = [(r.status, r.reason) for r in plan.filters]
    assert statuses[0] == (SKIPPED, "unknown column")
    assert statuses[1][0] == IGNORED
    assert statuses[2] == (IGNORED, "literal does not parse")
    assert statuses[3] == (SKIPPED, "empty value")
    assert statuses[4][0] == "applied"


def test_kpis(edge):
    from sparkboard.specs import Kpi
    row = measures.kpi_batch(edge, [Kpi("n", "amount", "count"), Kpi("s", "amount", "sum"),
                                    Kpi("a", "amount", "avg"), Kpi("lo", "amount", "min"),
                                    Kpi("hi", "amount", "max")]).first()
    assert tuple(row) == (6, 1012.0, 253.0, -2.5, 1000.0)
    empty = measures.kpi_batch(filter_dataset(edge, (Filter("cat", "eq", "zzz"),)),
                               [Kpi("n", "amount", "count"), Kpi("s", "amount", "sum")]).first()
    assert tuple(empty) == (0, None)


def test_groups_keep_case_and_blank_labels(edge):
    rows = measures.category_values(edge, "cat", "amount", "sum").collect()
    assert {r["label"]: r["value"] for r in rows} == {
        "cafe": 1000.0, "Cafe": 10.5, "Te": 1.5, "": None, "(Sin valor)": None}
    top = measures.top_categories(edge, "cat", "amount", "sum", 3).collect()
    assert [(r["position"], r["label"]) for r in top] == [(1, "cafe"), (2, "Cafe"), (3, "Te")]


def test_monthly_series(edge):
    rows = measures.time_series(edge, "opened", "amount", "sum", "month").collect()
    assert [(r["label"], r["value"], r["lines"]) for r in rows] == [("2025-05", 1014.5, 3), ("2025-06", -2.5, 1)]


def test_typed_sorts(edge):
    def order(column, direction):
        page = browse.table_page(edge, ["id"], column, direction, 1, 10).collect()
        return [r["id"] for r in page]

    assert order("amount", "asc") == [3, 6, 1, 2, 4, 5]
    assert order("amount", "desc") == [2, 1, 6, 3, 4, 5]
    assert order("cat", "asc") == [4, 5, 1, 2, 3, 6]
    assert order("nothing", "asc") == [1, 2, 3, 4, 5, 6]


def test_distinct_values_and_suggestions(edge):
    assert [r["value"] for r in browse.distinct_values(edge, "cat").collect()] == ["Cafe", "Te", "cafe"]
    assert [r["value"] for r in browse.distinct_values(edge, "cat", search=" CA").collect()] == ["Cafe", "cafe"]


def test_pages_concatenate_to_the_full_sort(edge):
    pages = [browse.table_page(edge, ["id"], "amount", "asc", p, 4).collect() for p in (1, 2, 3)]
    assert [r["id"] for page in pages for r in page] == [3, 6, 1, 2, 4, 5]
    assert [r["position"] for page in pages for r in page] == [1, 2, 3, 4, 5, 6]
    assert pages[2] == []
