"""One sales history from exports whose periods overlap.

Branches export the same days more than once: a week and its month, or a period
exported again. ``one_export_per_day`` lets a single export speak for each
branch and day, so nothing is counted twice. Lines dated outside their own
file's period (late entries) are in no other export and always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkboard.sources.versions import current_versions


def current_lines(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """The lines of current file versions, each (export_id, row_no) once."""
    current = current_versions(export_files).select(F.col("current_export_id").alias("export_id"))
    return lines.join(current, "export_id", "left_semi").dropDuplicates(["export_id", "row_no"])


def one_export_per_day(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """``lines`` with ``late``, keeping one export's lines for each branch and day.

    ``lines`` has export_id, match_key (the branch) and apertura_ts; lines without
    a time are left out. Of the exports with lines in their own period for a
    branch and day, the one with the latest file time speaks, then the larger
    id. An open period bound is null.
    """
    files = export_files.select("export_id", "period_start", "period_end", "modified_at")
    dated = lines.where("apertura_ts is not null").join(files, "export_id").withColumn(
        "late", F.coalesce(F.col("apertura_ts") < F.col("period_start"), F.lit(False))
        | F.coalesce(F.col("apertura_ts") > F.col("period_end"), F.lit(False)))
    day = Window.partitionBy("match_key", F.to_date("apertura_ts"))
    speaker = F.max(F.when(~F.col("late"), F.struct("modified_at", "export_id"))).over(day)
    kept = dated.withColumn("speaker", speaker).where(F.col("late") | (F.col("export_id") == F.col("speaker.export_id")))
    return kept.select(*lines.columns, "late")


def like_for_like(history: DataFrame) -> DataFrame:
    """Monthly sales of each branch next to those a year earlier, over the days that both years cover.

    ``history`` has match_key, apertura_ts, total_num and late. A day is covered by
    a line that isn't late, so a missing export never looks like lost sales; late
    lines of a compared day count. 29 February has no counterpart.
    """
    daily = history.groupBy(F.col("match_key").alias("branch"), F.to_date("apertura_ts").alias("day")).agg(
        F.count("*").alias("tickets"), F.sum("total_num").alias("total"), F.bool_or(~F.col("late")).alias("covered")).where("covered").drop("covered")
    earlier = daily.where("date_format(day, 'MM-dd') <> '02-29'").select(
        "branch", F.add_months("day", 12).alias("day"), F.col("tickets").alias("previous_tickets"), F.col("total").alias("previous_total"))
    months = daily.join(earlier, ["branch", "day"]).groupBy("branch", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("days"), *[F.sum(c).alias(c) for c in ("tickets", "total", "previous_tickets", "previous_total")])
    return months.withColumn("ratio", F.when(F.col("previous_total") > 0, F.col("total") / F.col("previous_total")))
