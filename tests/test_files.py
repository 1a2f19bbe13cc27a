"""CSV export files: exact round trip through storage, header names, typing."""

from __future__ import annotations

import uuid

from sparkboard.operators.profile import profile_text_columns
from sparkboard.session import checkpoint_root
from sparkboard.sources import files

# Made-up export rows with a delimiter and quotes inside a field and a
# repeated header name.
ROWS = [("01/05/2025 09:00", 'Taco; "especial"', "1.234,50", "a"),
        ("02/05/2025", "Café", "(12,5)", "b"),
        ("sin fecha", None, "n/d", "c")]


def test_csv_round_trip_and_typing(spark):
    folder = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex}"
    header = ("APERTURA", " producto ", "Total", "TOTAL")
    df = spark.createDataFrame(ROWS, ", ".join(f"c{i} string" for i in range(4)))
    lines = [";".join(header)] + [
        ";".join("" if v is None else ('"' + v.replace('"', '""') + '"' if (";" in v or '"' in v) else v)
                 for v in row) for row in ROWS]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    read = files.read_export_csv(spark, folder, ";", "utf-8-sig")
    assert read.columns == ["APERTURA", "producto", "Total", "TOTAL_2"]
    got = [tuple(r) for r in read.collect()]
    assert got == [("01/05/2025 09:00", 'Taco; "especial"', "1.234,50", "a"),
                   ("02/05/2025", "Café", "(12,5)", "b"), ("sin fecha", None, "n/d", "c")]
    votes = {r["column_name"]: r["logical_type"] for r in profile_text_columns(read, read.columns).collect()}
    assert votes == {"APERTURA": "date", "producto": "text", "Total": "number", "TOTAL_2": "text"}
    typed = files.add_typed_columns(read, {"APERTURA": "date", "Total": "number"}, ",", True)
    values = [(r["APERTURA_ts"] is not None, r["Total_num"]) for r in typed.collect()]
    assert values == [(True, 1234.5), (True, -12.5), (False, None)]
    assert df.count() == 3


def test_catalogued_files_are_read_by_layout(spark):
    folder = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex}"
    # Made-up files: two share a layout but not a header, one has malformed lines, one was never delivered.
    lines = {1: ["\ufeffProducto;Total", 'Taco "al; pastor";12,5', '"Taco ""al; pastor""";', "short", "a;b;c", ""],
             2: ["TOTAL;Mesero", "9;"], 3: ["producto|total|Total", "x|1|2"]}
    for number, text in lines.items():
        spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(f"{folder}/export_id={number}")
    catalogue = spark.createDataFrame(
        [(1, ";", "utf-8", ["Producto", "Total"]), (2, ";", "utf-8", ["TOTAL", "Mesero"]), (3, "|", "utf-8", ["producto", "total", "Total"]),
         (4, ";", "utf-8", ["Producto", "Total"])], "export_id bigint, delimiter string, encoding string, header array<string>")
    read = files.scan_export_files(spark, folder, catalogue)
    assert sorted(tuple(r) for r in read.cells.collect()) == [
        (1, "Producto", 'Taco "al; pastor"'), (1, "Total", ""), (2, "Mesero", ""), (2, "TOTAL", "9"),
        (3, "Total_2", "2"), (3, "producto", "x"), (3, "total", "1")]
    assert sorted(tuple(r) for r in read.malformed.collect()) == [(1, 'Taco "al; pastor";12,5'), (1, "a;b;c"), (1, "short")]
    assert files.scan_export_files(spark, folder, catalogue.limit(0)).cells.count() == 0
    own = files.read_layout(spark, folder, ";", "utf-8", 2, [2])
    assert [path.split("/")[-2] for path in own.inputFiles()] == ["export_id=2"]


def test_many_files_are_listed_by_few_tasks(spark):
    folder, many = f"{checkpoint_root(spark)}/csv-{uuid.uuid4().hex}", 80
    lines = spark.range(many).selectExpr("id AS export_id", "explode(array('total', string(id))) AS value")
    lines.coalesce(1).write.partitionBy("export_id").text(folder)
    catalogue = spark.range(many).selectExpr("id AS export_id", "';' AS delimiter", "'utf-8' AS encoding", "array('total') AS header")
    before, tracker = spark.conf.get(files.LISTING_TASKS), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(folder, "scan")
    try:
        cells = files.scan_export_files(spark, folder, catalogue).cells
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(folder) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < many
    assert sorted(tuple(r) for r in cells.collect()) == sorted((i, "total", str(i)) for i in range(many))
    assert spark.conf.get(files.LISTING_TASKS) == before


def test_no_file_delivered(spark, tmp_path):
    catalogue = spark.createDataFrame([(1, ";", "utf-8", ["total"])], "export_id bigint, delimiter string, encoding string, header array<string>")
    read = files.scan_export_files(spark, str(tmp_path), catalogue)
    assert read.cells.count() == read.malformed.count() == 0
