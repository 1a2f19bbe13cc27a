"""Column types forced by how a dashboard uses the columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkboard.dataset import q
from sparkboard.functions.dates import parse_timestamp
from sparkboard.functions.numbers import parse_number_declared
from sparkboard.functions.text import is_blank_cell
from sparkboard.operators.profile import profile_text_columns
from sparkboard.specs import Dashboard


def used_types(dashboard: Dashboard) -> dict[str, str]:
    """'date' for range and trend columns, 'number' for aggregated and scatter columns, by trimmed lower-case name.

    Counting a column asks nothing of its type, and a date stays a date.
    """
    ranges = [dashboard.date_range.column] if dashboard.date_range else []
    dates = ranges + [c.date_column for c in dashboard.charts if c.mode == "tendencia"]
    numbers = [k.column for k in dashboard.kpis if k.aggregation != "count"]
    numbers += [c.y_column for c in dashboard.charts if c.mode != "scatter" and c.aggregation != "count"]
    numbers += [name for c in dashboard.charts if c.mode == "scatter" for name in (c.x_column, c.y_column)]
    used = {"number": numbers, "date": dates}
    return {str(name).strip().lower(): kind for kind, names in used.items() for name in names if name}


def types_by_usage(df: DataFrame, columns: list[str], dashboard: Dashboard, dayfirst_sql: str, decimal_mark_sql: str) -> DataFrame:
    """Each column's voted type, its type under ``dashboard``, and its cells that the latter cannot read.

    A column is a date if its cells or its use say so, else a number if either
    does, else text, which reads everything. Blank cells never fail.
    """
    votes = profile_text_columns(df, columns, dayfirst_sql).select("column_name", F.col("logical_type").alias("voted_type"))
    cells = df.select(F.expr(dayfirst_sql).alias("dayfirst"), F.expr(decimal_mark_sql).alias("mark"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).alias("raw")) for c in columns])).alias("c")).select("c.*", "dayfirst", "mark")
    failed = cells.where(~is_blank_cell(F.col("raw"))).groupBy("column_name").agg(
        F.count_if(parse_timestamp("`raw`", "`dayfirst`").isNull()).alias("date"),
        F.count_if(parse_number_declared("`raw`", "`mark`").isNull()).alias("number"))
    used = used_types(dashboard)
    wanted = F.create_map(*[F.lit(x) for c in columns for x in (c, used.get(c.strip().lower(), "text"))])[F.col("column_name")]
    either = F.array(F.col("voted_type"), wanted)
    kind = F.when(F.array_contains(either, "date"), "date").when(F.array_contains(either, "number"), "number").otherwise("text")
    found = votes.join(failed, "column_name", "left").withColumn("logical_type", kind)
    count = F.when(F.col("logical_type") == "date", F.col("date")).when(F.col("logical_type") == "number", F.col("number"))
    return found.select("column_name", "voted_type", "logical_type", F.coalesce(count, F.lit(0)).alias("failed"))
