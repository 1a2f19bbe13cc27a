"""Raw export splitting, header names, type votes and the incremental typed table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sparkboard.session import checkpoint_root
from sparkboard.sources import exports, raw_text, versions

FILES_SCHEMA = ("export_id bigint, file_name string, source_kind string, delimiter string, decimal_mark string, "
                "encoding string, dayfirst boolean, period_start timestamp_ntz, period_end timestamp_ntz, "
                "modified_at timestamp_ntz, size_bytes bigint, header array<string>, loaded boolean")


# Catalogue rows made up for the test.
def _file(export_id, name, delimiter=";", mark=",", header=("a", "b", "c"), modified=dt.datetime(2025, 3, 1),
          kind="tickets"):
    return (export_id, name, kind, delimiter, mark, "utf-8", True, dt.datetime(2025, 1, 1),
            dt.datetime(2025, 1, 31), modified, 10, list(header), False)


def test_header_names_are_trimmed_and_unique(spark):
    files = spark.createDataFrame([_file(1, "x.csv", header=(" Total ", "total", "", "TOTAL", "total_2"))],
                                  FILES_SCHEMA)
    names = [r["column_name"] for r in raw_text.normalize_headers(files).orderBy("position").collect()]
    assert names == ["Total", "total_2", "column_3", "TOTAL_3", "total_2_2"]


def test_lines_split_with_quotes_and_quarantine(spark):
    files = spark.createDataFrame([_file(1, "a.csv", ";"), _file(2, "b.csv", "|"), _file(3, "c.csv", "\t")],
                                  FILES_SCHEMA)
    # Made-up export lines: a byte-order mark, quoted delimiters, doubled quotes,
    # a short line, a long line and an empty line.
    lines = [(1, 1, "\ufeffa;b;c"), (1, 2, '"x;y";"say ""hi""";'), (1, 3, "1;2"), (1, 4, "1;2;3;4"),
             (1, 5, ""), (1, 6, ";;"), (1, 7, ';"a""";'), (2, 1, "a|b"), (2, 2, " p | q "), (3, 1, "a\tb"),
             (3, 2, "1,5\t")]
    text = spark.createDataFrame(lines, "export_id bigint, line_no int, line string")
    split = raw_text.split_lines(text, files)
    cells = {(r["export_id"], r["line_no"], r["position"]): r["cell"] for r in split.cells.collect()}
    assert cells[(1, 1, 1)] == "a"
    assert (cells[(1, 2, 1)], cells[(1, 2, 2)], cells[(1, 2, 3)]) == ("x;y", 'say "hi"', "")
    assert (cells[(2, 2, 1)], cells[(2, 2, 2)]) == (" p ", " q ")
    assert (cells[(1, 6, 1)], cells[(1, 6, 2)], cells[(1, 6, 3)]) == ("", "", "")
    assert (cells[(1, 7, 1)], cells[(1, 7, 2)], cells[(1, 7, 3)]) == ("", 'a"', "")
    assert (cells[(3, 2, 1)], cells[(3, 2, 2)]) == ("1,5", "")
    assert sorted((r["export_id"], r["line_no"]) for r in split.quarantine.collect()) == [(1, 3), (1, 4)]
    assert not any(k[1] == 5 for k in cells)


def test_type_vote_and_physical_types(spark):
    files = spark.createDataFrame([_file(1, "a.csv", ";", ",", ("fecha", "monto", "nota", "n", "ok"))],
                                  FILES_SCHEMA)
    lines = [(1, 1, "fecha;monto;nota;n;ok"), (1, 2, "01/05/2025;1.234,5;x;1;true"),
             (1, 3, "02/05/2025;7,25;y;-2;False"), (1, 4, "sin fecha;n/d;z;3;TRUE"),
             (1, 5, " ;;w;4;true")]
    split = raw_text.split_lines(spark.createDataFrame(lines, "export_id bigint, line_no int, line string"), files)
    votes = {r["column_name"]: r for r in raw_text.vote_column_types(split, files).collect()}
    assert votes["fecha"]["logical_type"] == "date" and votes["fecha"]["non_empty"] == 3
    assert votes["monto"]["logical_type"] == "number"
    assert votes["nota"]["logical_type"] == "text"
    physical = {r["position"]: r["physical_type"] for r in raw_text.physical_types(split, files).collect()}
    assert physical == {1: "string", 2: "string", 3: "string", 4: "bigint", 5: "boolean"}
    converted = raw_text.convert_cells(split, raw_text.vote_column_types(split, files), files)
    row = converted.where((F.col("line_no") == 2) & (F.col("column_name") == "monto")).first()
    assert row["number_value"] == 1234.5 and row["raw_value"] == "1.234,5"


def test_current_versions(spark):
    files = spark.createDataFrame([
        _file(1, "a.csv", modified=dt.datetime(2025, 3, 1)), _file(2, "a.csv", modified=dt.datetime(2025, 4, 1)),
        _file(3, "a.csv", modified=dt.datetime(2025, 4, 1)), _file(4, "A.csv")], FILES_SCHEMA)
    rows = {r["file_name"]: r for r in versions.current_versions(files).collect()}
    assert rows["a.csv"]["current_export_id"] == 3 and rows["a.csv"]["superseded_ids"] == [1, 2]
    assert rows["a.csv"]["versions"] == 3 and rows["A.csv"]["superseded_ids"] == []


def test_refresh_converts_only_new_versions(spark, small_dir):
    lines = exports.read_table(spark, small_dir, "product_lines")
    files = exports.read_table(spark, small_dir, "export_files")
    table = f"{checkpoint_root(spark)}/refresh-test-{uuid.uuid4().hex}"
    first = versions.refresh_typed_products(spark, lines, files, table)
    expected = sorted(map(tuple, first.collect()), key=repr)
    runs = len(os.listdir(f"{table}/manifest"))
    again = versions.refresh_typed_products(spark, lines, files, table)
    assert sorted(map(tuple, again.collect()), key=repr) == expected
    assert len(os.listdir(f"{table}/manifest")) == runs
    # A new version of one product file replaces the old one.
    product_file = files.where(F.col("source_kind") == "productos").orderBy("export_id").first()
    newer = product_file.asDict()
    newer.update(export_id=newer["export_id"] + 10_000_000, modified_at=newer["modified_at"] + dt.timedelta(days=1))
    files2 = files.unionByName(spark.createDataFrame([newer], files.schema))
    lines2 = lines.unionByName(lines.where(F.col("export_id") == product_file["export_id"]).withColumn(
        "export_id", F.lit(newer["export_id"])).limit(3))
    refreshed = versions.refresh_typed_products(spark, lines2, files2, table)
    ids = {r["export_id"] for r in refreshed.select("export_id").distinct().collect()}
    assert product_file["export_id"] not in ids and newer["export_id"] in ids
    assert refreshed.where(F.col("export_id") == newer["export_id"]).count() == 3


def test_refresh_restarts_after_a_stop_and_sees_changed_files(spark, small_dir, monkeypatch):
    lines = exports.read_table(spark, small_dir, "product_lines")
    files = exports.read_table(spark, small_dir, "export_files")
    table = f"{checkpoint_root(spark)}/refresh-test-{uuid.uuid4().hex}"
    # What a run leaves that stopped while writing its first manifest.
    os.makedirs(f"{table}/manifest/run=1/_temporary/0")
    first = versions.refresh_typed_products(spark, lines, files, table).count()
    assert first > 0
    # A run that stops after writing its data adds nothing to the table.
    chosen = files.where(F.col("source_kind") == "productos").join(
        versions.current_versions(files).select(F.col("current_export_id").alias("export_id")), "export_id").join(
        lines.select("export_id").distinct(), "export_id").orderBy("export_id").first()["export_id"]
    changed = files.withColumn("size_bytes", F.when(F.col("export_id") == chosen, F.col("size_bytes") + 1)
                               .otherwise(F.col("size_bytes")))
    shorter = lines.where((F.col("export_id") != chosen) | (F.col("row_no") == 1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(lines.write), "mode", stop)
        with pytest.raises(RuntimeError):
            versions.refresh_typed_products(spark, shorter, changed, table)
    assert versions.read_refreshed(spark, table).count() == first
    # The next run converts the changed file again, under the same id.
    again = versions.refresh_typed_products(spark, shorter, changed, table)
    removed = lines.where((F.col("export_id") == chosen) & (F.col("row_no") != 1)).count()
    assert removed > 0 and again.count() == first - removed
