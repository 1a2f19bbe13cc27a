"""Streaming jobs: incremental arrival, restart from checkpoint, equality with batch."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from sparkboard.jobs import streams, tickets
from sparkboard.session import checkpoint_root
from sparkboard.sources import exports
from sparkboard.streaming import jobs
from sparkboard.streaming.jobs import StreamFolders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_into_files(spark, df, folder, parts):
    """Writes ``df`` as ``parts`` Parquet files arriving one after another."""
    keyed = df.withColumn("_part", F.abs(F.hash("export_id", "row_no")) % parts)
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival-{i}")


def test_stream_catches_up_in_steps_without_loss_or_doubles(spark, small_dir):
    root = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex}"
    rows = exports.read_table(spark, small_dir, "ticket_rows")
    files = exports.read_table(spark, small_dir, "export_files")
    _split_into_files(spark, rows, f"{root}/staging", 3)
    inbox = f"{root}/inbox"
    folders = StreamFolders.under(f"{root}/job")
    daily = kpis = None
    for i in range(3):
        # one more file arrives, then the job runs again from its checkpoint
        spark.read.parquet(f"{root}/staging/arrival-{i}").write.mode("append").parquet(inbox)
        daily = jobs.daily_ticket_totals_stream(spark, inbox, files, folders)
    again = jobs.daily_ticket_totals_stream(spark, inbox, files, folders)
    expected = (tickets.monthly_ticket_trend(spark, small_dir).count(),)
    assert expected[0] > 0
    batch = (exports.typed_ticket_rows(rows, files).where(F.col("apertura_ts").isNotNull())
             .groupBy(F.date_format("apertura_ts", "yyyy-MM-dd").alias("day"))
             .agg(F.count(F.lit(1)).alias("tickets"), F.sum("total_num").alias("total_sum")))
    got = {r["day"]: (r["tickets"], round(r["total_sum"] or 0, 6)) for r in daily.collect()}
    want = {r["day"]: (r["tickets"], round(r["total_sum"] or 0, 6)) for r in batch.collect()}
    assert got == want
    assert _rows(again) == _rows(daily)
    kpis = jobs.branch_kpis_stream(spark, inbox, files, StreamFolders.under(f"{root}/kpis"))
    per_branch = {r["match_key"]: r["tickets"] for r in tickets.kpis_per_branch(spark, small_dir).collect()}
    assert {r["match_key"]: r["tickets"] for r in kpis.collect()} == per_branch


def test_typed_stream_keeps_every_input_row_once(spark, small_dir):
    root = f"{checkpoint_root(spark)}/typed-stream-{uuid.uuid4().hex}"
    lines = exports.read_table(spark, small_dir, "product_lines")
    files = exports.read_table(spark, small_dir, "export_files")
    _split_into_files(spark, lines, f"{root}/staging", 2)
    inbox = f"{root}/inbox"
    folders = StreamFolders.under(f"{root}/job")
    for i in range(2):
        spark.read.parquet(f"{root}/staging/arrival-{i}").write.mode("append").parquet(inbox)
        out = jobs.type_product_lines_stream(spark, inbox, files, folders)
    out = jobs.type_product_lines_stream(spark, inbox, files, folders)
    assert out.count() == lines.count()
    assert out.select("export_id", "row_no").distinct().count() == lines.select("export_id", "row_no").distinct().count()


def test_versions_stream_matches_batch(spark, small_dir):
    from sparkboard.sources.versions import current_versions
    root = f"{checkpoint_root(spark)}/versions-stream-{uuid.uuid4().hex}"
    files = exports.read_table(spark, small_dir, "export_files")
    files.write.parquet(f"{root}/inbox")
    out = jobs.current_versions_stream(spark, f"{root}/inbox", StreamFolders.under(f"{root}/job"))
    batch = current_versions(files).select("file_name", "current_export_id", "current_modified_at", "versions")
    assert _rows(out) == _rows(batch)


def test_streams_read_tables_kept_as_folders_of_part_files(spark, small_dir):
    folder = f"{checkpoint_root(spark)}/parts-{uuid.uuid4().hex}"
    for name in ("product_lines", "ticket_rows", "export_files"):
        exports.read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_type_product_lines, streams.stream_daily_ticket_totals, streams.stream_branch_kpis,
                streams.stream_current_export_versions):
        found = _rows(job(spark, folder))
        assert found and found == _rows(job(spark, small_dir))
