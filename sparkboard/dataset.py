"""A table plus its column profile: the unit every dashboard query runs on.

A ``Dataset`` pairs a DataFrame with small driver-side metadata: the logical
type of each column (``date``, ``number`` or ``text``) and, for text columns
that hold dates or numbers, the name of the parsed companion column. Queries
read ``num(c)`` and ``ts(c)`` and never re-parse what a companion holds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkboard.functions import sqltext
from sparkboard.functions.dates import timestamp_sql
from sparkboard.functions.numbers import guessed_number_sql
from sparkboard.functions.text import label_sql, match_key_sql
from sparkboard.sources import exports

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def logical_type_of(data_type: T.DataType) -> str:
    """Logical type from a stored Spark type; booleans are text labels."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "number"
    if isinstance(data_type, TIME_TYPES):
        return "date"
    return "text"


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class Dataset:
    df: DataFrame
    kinds: dict[str, str]
    typed: dict[str, str] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    dayfirst: bool = True

    @property
    def columns(self) -> list[str]:
        """Visible columns: companions are hidden behind their originals."""
        hidden = set(self.typed.values())
        return [c for c in self.df.columns if c not in hidden]

    def resolve(self, name) -> str | None:
        """Column name matched after trimming and ignoring case."""
        if name is None:
            return None
        wanted = str(name).strip().lower()
        if not wanted:
            return None
        for column in self.columns:
            if column.strip().lower() == wanted:
                return column
        return None

    def resolve_many(self, names) -> list[str]:
        """Resolved names in request order, unknown and repeated names dropped."""
        out: list[str] = []
        for name in names or ():
            column = self.resolve(name)
            if column is not None and column not in out:
                out.append(column)
        return out

    def kind(self, column: str) -> str:
        return self.kinds.get(column, "text")

    def date_columns(self) -> list[str]:
        return [c for c in self.columns if self.kind(c) == "date"]

    def num_sql(self, column: str) -> str:
        """SQL text of the numeric value: the companion, the stored number, or the text parsed."""
        if column in self.typed:
            return sqltext.name(self.typed[column])
        dtype = self.df.schema[column].dataType
        if isinstance(dtype, T.BooleanType):
            return f"CAST(CAST({sqltext.name(column)} AS INT) AS DOUBLE)"
        if isinstance(dtype, NUMERIC_TYPES):
            return f"CAST({sqltext.name(column)} AS DOUBLE)"
        return guessed_number_sql(sqltext.name(column))

    def ts_sql(self, column: str) -> str:
        """SQL text of the timestamp value: the companion, the stored time, or the text parsed."""
        if column in self.typed:
            return sqltext.name(self.typed[column])
        dtype = self.df.schema[column].dataType
        if isinstance(dtype, T.TimestampNTZType):
            return sqltext.name(column)
        if isinstance(dtype, TIME_TYPES):
            return f"CAST({sqltext.name(column)} AS TIMESTAMP_NTZ)"
        return timestamp_sql(sqltext.name(column), sqltext.sql_bool(self.dayfirst))

    def key_sql(self, column: str) -> str:
        return match_key_sql(sqltext.name(column))

    def label_sql(self, column: str) -> str:
        return label_sql(sqltext.name(column))

    def num(self, column: str) -> Column:
        """Numeric value: the companion if any, else the column as double."""
        return F.expr(self.num_sql(column))

    def ts(self, column: str) -> Column:
        """Timestamp value: the companion if any, else the column parsed."""
        return F.expr(self.ts_sql(column))

    def key(self, column: str) -> Column:
        return F.expr(self.key_sql(column))

    def label(self, column: str) -> Column:
        return F.expr(self.label_sql(column))

    def sort_value(self, column: str) -> Column:
        """Value a table sorts on: typed for dates and numbers, else the key."""
        kind = self.kind(column)
        if kind == "number":
            return self.num(column)
        if kind == "date":
            return self.ts(column)
        return self.key(column)

    def with_df(self, df: DataFrame) -> "Dataset":
        return Dataset(df, self.kinds, self.typed, self.order_by, self.dayfirst)


def _typed_profile(text_columns, amounts, time_column="apertura"):
    kinds = {c: "text" for c in text_columns}
    typed = {}
    for c in amounts:
        kinds[c] = "number"
        typed[c] = f"{c}_num"
    kinds[time_column] = "date"
    typed[time_column] = f"{time_column}_ts"
    return kinds, typed


def product_dataset(product_lines: DataFrame, export_files: DataFrame) -> Dataset:
    """Product lines with parsed companions; file order is export_id, row_no."""
    df = exports.typed_product_lines(product_lines, export_files)
    kinds, typed = _typed_profile(exports.PRODUCT_TEXT_COLUMNS, exports.PRODUCT_AMOUNTS)
    kinds.update({"export_id": "number", "row_no": "number"})
    return Dataset(df, kinds, typed, ("export_id", "row_no"))


def ticket_dataset(ticket_rows: DataFrame, export_files: DataFrame) -> Dataset:
    """Ticket lines with parsed companions; flags stay text."""
    df = exports.typed_ticket_rows(ticket_rows, export_files)
    kinds, typed = _typed_profile(exports.TICKET_TEXT_COLUMNS, exports.TICKET_AMOUNTS)
    kinds.update({"export_id": "number", "row_no": "number"})
    return Dataset(df, kinds, typed, ("export_id", "row_no"))


def stored_dataset(df: DataFrame, order_by: tuple[str, ...] = (), dayfirst: bool = True) -> Dataset:
    """A natively typed table: logical types come from the stored types."""
    kinds = {f.name: logical_type_of(f.dataType) for f in df.schema.fields}
    return Dataset(df, kinds, {}, order_by, dayfirst)
