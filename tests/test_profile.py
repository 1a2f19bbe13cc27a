"""Profiles and sketches: exact where promised, within bounds where approximate."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkboard.functions.text import category_label, strip_whitespace
from sparkboard.jobs import profiling
from sparkboard.operators import profile
from sparkboard.sources import exports


def test_frequent_labels_are_within_bounds(spark, mid_dir):
    lines = exports.read_table(spark, mid_dir, "product_lines")
    n = lines.count()
    exact = {r["label"]: r["count"] for r in
             lines.groupBy(category_label(F.col("producto")).alias("label")).count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = profiling.approx_top_products(spark, mid_dir).collect()
    assert [r["position"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["estimate"] - exact[r["label"]]) <= 0.001 * n
    shown = {r["label"] for r in got}
    assert all(label in shown for label, c in exact.items() if c > tenth + 0.002 * n)


def test_small_summaries_still_bound_errors(spark):
    # Labels made up for the test: many distinct ones and two heavy ones, 5 counters per partition.
    rows = [("hot",)] * 400 + [("warm",)] * 200 + [(f"cold{i}",) for i in range(400)]
    df = spark.createDataFrame(rows, "label string").repartition(4)
    got = {r["label"]: r["estimate"] for r in profile.frequent_labels(df, 2, counters=5).collect()}
    assert set(got) == {"hot", "warm"}
    assert 400 - 1000 / 6 <= got["hot"] <= 400 and 200 - 1000 / 6 <= got["warm"] <= 200


def test_cardinality_is_close_and_exact_when_small(spark, mid_dir):
    out = {(r["table_name"], r["column_name"]): r["distinct_estimate"]
           for r in profiling.approx_column_cardinality(spark, mid_dir).collect()}
    for table, columns in (("product_lines", exports.PRODUCT_TEXT_COLUMNS),
                           ("ticket_rows", exports.TICKET_TEXT_COLUMNS)):
        df = exports.read_table(spark, mid_dir, table)
        for c in columns:
            v = strip_whitespace(F.col(c))
            exact = df.where(v != "").select(v.alias("v")).distinct().count()
            est = out[(table, c)]
            if exact <= 20:
                assert est == exact, c
            else:
                assert abs(est - exact) <= 0.05 * exact, c


def test_profile_counts_every_row(spark, small_dir):
    rows = {r["column_name"]: r for r in profiling.profile_product_columns(spark, small_dir).collect()}
    total = exports.read_table(spark, small_dir, "product_lines").count()
    assert len(rows) == 11 and all(r["rows"] == total for r in rows.values())
    assert rows["apertura"]["logical_type"] == "date"
    assert rows["total"]["logical_type"] == "number"
    assert rows["producto"]["logical_type"] == "text"
