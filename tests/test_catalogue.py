"""The product catalogue, lost accents and the daily rollup."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from sparkboard.operators import catalogue, rollup
from sparkboard.session import checkpoint_root
from sparkboard.sources import exports

FILES = exports.SCHEMAS["export_files"]


def test_products_take_their_most_frequent_texts(spark):
    day = datetime(2025, 3, 1)
    rows = [("Taco ", "Food", None, day), ("taco", None, " ", None), ("taco", "food", "", datetime(2025, 3, 2)), ("Taco", " ", None, None),
            (None, "Food", "A", day), (" ", "Food", "A", day), ("Agua", None, "B", None)]
    lines = spark.createDataFrame(rows, "producto string, grupo string, clasificacion string, apertura_ts timestamp_ntz")
    entries = catalogue.product_catalogue(lines)
    assert sorted(tuple(r) for r in entries.collect()) == [
        ("agua", "Agua", None, "B", 1, 0, 0, None, None), ("taco", "Taco", "Food", None, 4, 2, 0, day, datetime(2025, 3, 2))]
    filled = catalogue.fill_labels(lines, entries)
    assert filled.columns == lines.columns
    assert sorted(map(repr, (tuple(r)[:3] for r in filled.collect()))) == sorted(map(repr, [
        ("Taco ", "Food", None), ("taco", "Food", " "), ("taco", "food", ""), ("Taco", "Food", None),
        (None, "Food", "A"), (" ", "Food", "A"), ("Agua", None, "B")]))


def test_lost_accents_need_a_single_fitting_text(spark):
    # Names made up for the test; U+FFFD stands for a letter that a wrong encoding destroyed.
    texts = [("p", "Caf�", 2), ("p", "Caf�", 1), ("p", "Café", 5), ("p", "Cafe", 5), ("p", "café", 1), ("q", "Cafè", 1),
             ("p", "Pi�a", 1), ("p", "Piña", 1), ("p", "Piéa", 1), ("p", "1�_%\\ñ", 1), ("p", "1é_%\\ñ", 1), ("p", "1é_%\\é", 1),
             ("p", "1éx%\\ñ", 1), ("p", "�!", 1), ("p", "😀!", 1), ("p", "éé!", 1), ("q", "No�", 1)]
    repairs = catalogue.repaired_texts(spark.createDataFrame(texts, "column_name string, text string, cells long"))
    found = {(r.column_name, r.damaged): (r.cells, r.candidates, r.repaired) for r in repairs.collect()}
    assert found == {("p", "Caf�"): (3, 1, "Café"), ("p", "Pi�a"): (1, 2, None), ("p", "1�_%\\ñ"): (1, 1, "1é_%\\ñ"),
                     ("p", "�!"): (1, 1, "😀!"), ("q", "No�"): (1, 0, None)}
    cells = spark.createDataFrame([(1, "P", " Caf�"), (2, "q", "Caf�"), (3, "p", None)], "line_no int, column_name string, cell string")
    assert sorted(tuple(r) for r in catalogue.repair_cells(cells, repairs).collect()) == [(1, "P", " Café"), (2, "q", "Caf�"), (3, "p", None)]


def test_rollup_follows_new_versions_and_survives_a_stop(spark, monkeypatch):
    def file(export_id, name, month):
        return (export_id, name, "productos", ";", ".", "utf-8", True, None, None, datetime(2025, month, 1), 1, [], True)

    def line(export_id, row, total, time="01/03/2025 10:00"):
        return (export_id, row, time, None, "Taco", None, "", "1", total, None, total, total, None)

    files = spark.createDataFrame([file(1, "a", 1), file(2, "b", 1)], FILES)
    lines = spark.createDataFrame([line(1, 1, "5"), line(1, 2, "9"), line(2, 1, "7"), line(2, 1, "7"), line(2, 2, "n/d", "?"), line(3, 1, "6")],
                                  exports.SCHEMAS["product_lines"])
    folder = f"{checkpoint_root(spark)}/rollup-test-{uuid.uuid4().hex}"

    def figures(table):
        return {str(r.day): (r.producto, r.grupo, r.clasificacion, r.lines, r.prices, r.total_sum, r.total_min, r.total_max) for r in table.collect()}

    undated = ("Taco", "(Sin valor)", "", 1, 0, None, None, None)
    first = {"2025-03-01": ("Taco", "(Sin valor)", "", 4, 4, 28.0, 5.0, 9.0), "None": undated}
    assert figures(rollup.refresh_rollup(lines, files, folder)) == first
    with monkeypatch.context() as patch:
        patch.setattr(rollup, "merge_figures", lambda _: pytest.fail("nothing is new"))
        assert figures(rollup.refresh_rollup(lines, files, folder)) == first
    # Export 3 replaces export 1; the run stops before its figures are merged.
    newer = files.unionByName(spark.createDataFrame([file(3, "a", 2)], FILES))
    with monkeypatch.context() as patch:
        patch.setattr(rollup, "merge_figures", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rollup.refresh_rollup(lines, newer, folder)
    assert figures(rollup.refresh_rollup(lines, newer, folder)) == {"2025-03-01": ("Taco", "(Sin valor)", "", 3, 3, 20.0, 6.0, 7.0), "None": undated}
