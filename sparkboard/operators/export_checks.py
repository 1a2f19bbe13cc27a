"""Checks that find exports which are missing, late or declared with the wrong format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkboard.functions.dates import DATE_START, normalize_datetime_text, parse_timestamp
from sparkboard.functions.numbers import AMOUNT_TEXT, parse_number_guessed
from sparkboard.functions.text import match_key, remove_whitespace

DAY_FIRST, MONTH_FIRST = r"^(1[3-9]|2[0-9]|3[01])/[0-9]{1,2}/[0-9]{4}", r"^[0-9]{1,2}/(1[3-9]|2[0-9]|3[01])/[0-9]{4}"


def late_lines(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per file with lines dated before its period: all its lines, the late ones and the earliest late time.

    ``lines`` has export_id and apertura, as text in the file's day/month order.
    """
    files = export_files.select("export_id", "file_name", "period_start", "dayfirst")
    timed = lines.join(files, "export_id").withColumn("time", parse_timestamp("`apertura`", "`dayfirst`"))
    late = F.col("time") < F.col("period_start")
    return (timed.groupBy("export_id", "file_name")
            .agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines"), F.min(F.when(late, F.col("time"))).alias("earliest"))
            .where("late_lines > 0"))


def period_coverage(requests: DataFrame, export_files: DataFrame, line_days: dict[str, DataFrame]) -> DataFrame:
    """A row for each day of each requested branch and period, with the delivered lines of that day.

    ``line_days`` gives, by the name of its count column, (export_id, day, n). A
    day without lines is pending if one of the period's files is not split yet,
    else missing. Requests without a file still give their days.
    """
    period = ["branch", "period_start", "period_end"]
    asked = requests.select(match_key(F.col("branch")).alias("branch"), *[F.to_date(c).alias(c) for c in period[1:]], "export_id").distinct()
    waiting = export_files.where(~F.col("loaded")).select("export_id", F.lit(True).alias("waiting"))
    periods = asked.join(waiting, "export_id", "left").groupBy(*period).agg(F.coalesce(F.max("waiting"), F.lit(False)).alias("waiting"))
    days = periods.where("period_start <= period_end").withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    names = list(line_days)
    lines = None
    for name in names:
        own = line_days[name].select("export_id", "day", *[(F.col("n") if n == name else F.lit(0)).cast("bigint").alias(n) for n in names])
        lines = own if lines is None else lines.unionByName(own)
    found = lines.join(asked, "export_id").groupBy(*period, "day").agg(*[F.sum(n).alias(n) for n in names])
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in names]
    state = (F.when(F.greatest(*[F.coalesce(n, F.lit(0)) for n in names], F.lit(0)) > 0, "covered")
             .when(F.col("waiting"), "pending").otherwise("missing"))
    return days.join(found, [*period, "day"], "left").select(*period, "day", *counts, state.alias("state"))


def shown_decimal_mark(cell: Column) -> Column:
    """The decimal mark that an amount's text shows by itself: of two marks the last, or one before one or two digits."""
    text = remove_whitespace(cell)
    both = F.regexp_extract(text, r"^[^.,]*[.,].*([.,])[^.,]*$", 1)
    alone = F.regexp_extract(text, r"^[^.,]*([.,])[0-9]{1,2}(?:[^0-9.,][^.,]*)?$", 1)
    return F.when(text.contains(".") & text.contains(","), both).otherwise(alone)


def format_conflicts(cells: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per file, how many cells show each decimal mark and each day/month order, and whether most deny the declared one.

    ``cells`` has export_id and cell. Only cells that show something are parsed.
    """
    text, cell = normalize_datetime_text("`cell`"), F.col("cell")
    amount = (cell.contains(".") | cell.contains(",")) & cell.rlike(AMOUNT_TEXT)
    dated = cell.rlike(DATE_START)
    shown = cells.where(amount | dated).select(
        "export_id", "cell", F.when(amount, shown_decimal_mark(cell)).alias("mark"),
        F.when(dated, F.when(text.rlike(DAY_FIRST), "day").when(text.rlike(MONTH_FIRST), "month")).alias("order"))
    number = F.when(F.col("mark").isin(".", ","), parse_number_guessed("`cell`").isNotNull())
    date = F.when(F.col("order").isNotNull(), parse_timestamp("`cell`", "true").isNotNull())
    counts = {"comma_cells": (F.col("mark") == ",") & number, "point_cells": (F.col("mark") == ".") & number,
              "day_first_cells": (F.col("order") == "day") & date, "month_first_cells": (F.col("order") == "month") & date}
    votes = shown.groupBy("export_id").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    found = export_files.select("export_id", "decimal_mark", "dayfirst").join(votes, "export_id", "left").fillna(0, list(counts))
    comma, point, day, month = [F.col(n) for n in counts]
    return found.select("export_id", *counts, F.when(F.col("decimal_mark") == ",", point > comma).otherwise(comma > point).alias("mark_conflict"),
                        F.when(F.col("dayfirst"), month > day).otherwise(day > month).alias("order_conflict"))
