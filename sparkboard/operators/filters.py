"""Filters and date ranges as boolean Column predicates.

Semantics follow the column's logical type:

* number: ``eq neq gt gte lt lte`` against the literal read by the guessed
  parser (the first item that parses), ``in`` against every item that parses.
  A NULL value never matches, not even ``neq``.
* date: the six comparisons on the full timestamp. A date-only literal means
  midnight, for every operator.
* text: compared by match key, so case and outer spaces never matter.
  ``neq`` keeps NULL rows (their key is ''); ``contains`` is a plain
  substring; ``in`` drops blank items; any other operator acts as ``eq``.

A filter naming no column or with an empty value is *skipped*. A filter the
column type cannot serve (``contains`` on a number, ``in`` on a date) or
whose literal does not parse is *ignored*: it selects every row and is
reported. Literals are parsed with the same Column parsers as the data, in
one small Spark job for all literals of a plan (``parse_literals``); the
predicates then compare against plain typed literals, so a date bound on a
stored timestamp reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.functions.dates import has_clock_time, parse_timestamp
from sparkboard.functions.numbers import parse_number_guessed
from sparkboard.functions import sqltext
from sparkboard.functions.text import SPACE_SEPARATORS, match_key_sql
from sparkboard.specs import COMPARISONS, DateRange, Filter

APPLIED, SKIPPED, IGNORED = "applied", "skipped", "ignored"


@dataclass(frozen=True)
class Literals:
    """Parsed values of filter literals: numbers (format guessed) and date-times."""

    numbers: dict[str, float | None]
    dates: dict[tuple[str, bool], object]
    clocks: dict[str, bool]


# Parsed literals by (text, dayfirst); dayfirst is None for numbers. Parsing
# is a pure function of the text, so results are kept for the process.
_LITERAL_CACHE: dict[tuple[str, bool | None], tuple] = {}
_LITERAL_CACHE_LIMIT = 10_000


def parse_literals(spark: SparkSession, numbers=(), dates=()) -> Literals:
    """Parses literal texts with the column parsers, all in one small job.

    ``dates`` holds (text, dayfirst) pairs. Texts parsed before are not
    parsed again.
    """
    wanted = [(str(t), None) for t in numbers] + [(str(t), bool(d)) for t, d in dates]
    known = {w: _LITERAL_CACHE[w] for w in wanted if w in _LITERAL_CACHE}
    missing = sorted(set(wanted) - known.keys(), key=repr)
    if missing:
        df = spark.createDataFrame(missing, "text string, dayfirst boolean")
        parsed = df.select("text", "dayfirst", parse_number_guessed("`text`").alias("number"),
                           parse_timestamp("`text`", "coalesce(`dayfirst`, true)").alias("ts"),
                           has_clock_time("`text`").alias("clock")).collect()
        fresh = {(r["text"], r["dayfirst"]): (r["number"], r["ts"], bool(r["clock"])) for r in parsed}
        known.update(fresh)
        if len(_LITERAL_CACHE) > _LITERAL_CACHE_LIMIT:
            _LITERAL_CACHE.clear()
        _LITERAL_CACHE.update(fresh)
    out = Literals({}, {}, {})
    for text, dayfirst in wanted:
        number, ts, clock = known[(text, dayfirst)]
        if dayfirst is None:
            out.numbers[text] = number
        else:
            out.dates[(text, dayfirst)] = ts
            out.clocks[text] = clock
    return out


@dataclass(frozen=True)
class ResolvedFilter:
    """A filter bound to a dataset column, with its outcome."""

    index: int
    spec: Filter
    column: str | None
    kind: str | None
    operator: str
    status: str
    reason: str
    predicate: Column | None = None


def ntz_literal(moment) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone applies."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def compare(value: Column, operator: str, literal: Column) -> Column:
    return {
        "eq": value == literal,
        "neq": value != literal,
        "gt": value > literal,
        "gte": value >= literal,
        "lt": value < literal,
        "lte": value <= literal,
    }[operator]


def _is_blank(value) -> bool:
    return value is None or str(value).strip(SPACE_SEPARATORS + "\t\r\n") == ""


def _items(flt: Filter) -> list:
    return [v for v in flt.items() if v is not None]


def literal_texts(ds: Dataset, filters=(), date_range: DateRange | None = None,
                  dayfirst: bool = True) -> tuple[list[str], list[tuple[str, bool]]]:
    """The number and date literal texts a plan over ``ds`` needs parsed."""
    numbers: list[str] = []
    dates: list[tuple[str, bool]] = []
    for flt in filters:
        column = ds.resolve(flt.column)
        if column is None:
            continue
        if ds.kind(column) == "number":
            numbers.extend(str(v) for v in _items(flt))
        elif ds.kind(column) == "date":
            dates.extend((str(v), dayfirst) for v in _items(flt)[:1])
    if date_range is not None and date_range.is_on():
        for bound in (date_range.start, date_range.end):
            if str(bound or "").strip():
                dates.append((str(bound).strip(), dayfirst))
    return numbers, dates


def resolve_filter(ds: Dataset, flt: Filter, literals: Literals, index: int = 0,
                   dayfirst: bool = True) -> ResolvedFilter:
    """Binds one filter to ``ds`` and builds its predicate."""
    op = flt.normalized_operator()
    column = ds.resolve(flt.column)
    items = _items(flt)
    if column is None:
        return ResolvedFilter(index, flt, None, None, op, SKIPPED, "unknown column")
    kind = ds.kind(column)
    if not items or all(str(v) == "" for v in items):
        return ResolvedFilter(index, flt, column, kind, op, SKIPPED, "empty value")

    def outcome(predicate, reason=""):
        return ResolvedFilter(index, flt, column, kind, op, APPLIED, reason, predicate)

    def ignored(reason):
        return ResolvedFilter(index, flt, column, kind, op, IGNORED, reason)

    if kind == "number":
        parsed = [literals.numbers.get(str(v)) for v in items]
        usable = [p for p in parsed if p is not None]
        if op not in COMPARISONS + ("in",):
            return ignored(f"operator {op} does not apply to numbers")
        if not usable:
            return ignored("literal does not parse")
        value = ds.num(column)
        if op == "in":
            return outcome(value.isin(*[F.lit(float(p)) for p in usable]))
        return outcome(compare(value, op, F.lit(float(usable[0]))))

    if kind == "date":
        if op not in COMPARISONS:
            return ignored(f"operator {op} does not apply to dates")
        moment = literals.dates.get((str(items[0]), dayfirst))
        if moment is None:
            return ignored("literal does not parse")
        return outcome(compare(ds.ts(column), op, ntz_literal(moment)))

    words = [str(v) for v in items if not _is_blank(v)]
    if not words:
        return ignored("only blank items")
    key = ds.key(column)
    keys = [F.expr(match_key_sql(sqltext.text(w))) for w in words]
    if op == "neq":
        return outcome(key != keys[0])
    if op == "contains":
        return outcome(key.contains(keys[0]))
    if op == "in":
        return outcome(key.isin(*keys))
    return outcome(key == keys[0], "" if op == "eq" else f"operator {op} acts as eq on text")


@dataclass(frozen=True)
class ResolvedRange:
    column: str | None
    status: str
    reason: str
    predicate: Column | None = None
    start: object = None
    end: object = None


def resolve_date_range(ds: Dataset, rng: DateRange | None, literals: Literals,
                       dayfirst: bool = True) -> ResolvedRange:
    """Inclusive range; a date-only end means before the next midnight.

    An unknown or non-date column falls back to the first date column. A
    bound that does not parse is ignored.
    """
    if rng is None or not rng.is_on():
        return ResolvedRange(None, SKIPPED, "range off")
    column = ds.resolve(rng.column)
    if column is None or ds.kind(column) != "date":
        dates = ds.date_columns()
        column = dates[0] if dates else None
    if column is None:
        return ResolvedRange(None, IGNORED, "no date column")
    value = ds.ts(column)
    parts: list[Column] = []
    problems: list[str] = []
    start_text = str(rng.start or "").strip()
    end_text = str(rng.end or "").strip()
    start = literals.dates.get((start_text, dayfirst)) if start_text else None
    end = literals.dates.get((end_text, dayfirst)) if end_text else None
    if start is not None:
        parts.append(value >= ntz_literal(start))
    elif start_text:
        problems.append("start does not parse")
    if end is not None:
        bound = ntz_literal(end)
        if literals.clocks.get(end_text, False):
            parts.append(value <= bound)
        else:
            parts.append(value < bound + F.expr("INTERVAL 1 DAY"))
    elif end_text:
        problems.append("end does not parse")
    if not parts:
        return ResolvedRange(column, IGNORED, "; ".join(problems))
    predicate = reduce(lambda a, b: a & b, parts)
    return ResolvedRange(column, APPLIED, "; ".join(problems), predicate, start, end)


@dataclass(frozen=True)
class FilterPlan:
    """Every filter and the range, resolved, and their AND as one predicate."""

    filters: tuple[ResolvedFilter, ...]
    date_range: ResolvedRange
    predicate: Column

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate)


def plan_filters(ds: Dataset, filters=(), date_range: DateRange | None = None,
                 dayfirst: bool = True, literals: Literals | None = None) -> FilterPlan:
    """ANDs all usable filters and the date range. There is no OR or NOT.

    Without ``literals``, the plan's own literals are parsed first.
    """
    if literals is None:
        numbers, dates = literal_texts(ds, filters, date_range, dayfirst)
        literals = parse_literals(ds.df.sparkSession, numbers, dates)
    resolved = tuple(resolve_filter(ds, f, literals, i, dayfirst) for i, f in enumerate(filters))
    rng = resolve_date_range(ds, date_range, literals, dayfirst)
    parts = [r.predicate for r in resolved if r.predicate is not None]
    if rng.predicate is not None:
        parts.append(rng.predicate)
    predicate = reduce(lambda a, b: a & b, parts) if parts else F.lit(True)
    return FilterPlan(resolved, rng, predicate)


def filter_dataset(ds: Dataset, filters=(), date_range: DateRange | None = None,
                   dayfirst: bool = True) -> Dataset:
    return ds.with_df(plan_filters(ds, filters, date_range, dayfirst).apply(ds.df))


REPORT_SCHEMA = ("filter_index int, column_requested string, column_resolved string, "
                 "logical_type string, operator string, status string, reason string, kept_rows bigint")


def report_rows(plan: FilterPlan) -> list[tuple]:
    """Per filter: index, requested column, resolved column, type, operator, status, reason."""
    return [(r.index, None if r.spec.column is None else str(r.spec.column), r.column, r.kind,
             r.operator, r.status, r.reason) for r in plan.filters]


def filter_report(ds: Dataset, plan: FilterPlan) -> DataFrame:
    """What happened to each filter: applied, skipped or ignored, why, and how many rows it keeps on its own.

    One aggregate over ``ds`` counts for all filters; one without a predicate keeps every row.
    """
    kept = ds.df.agg(*[F.count("*") if r.predicate is None else F.count_if(r.predicate) for r in plan.filters]).first()
    rows = [(*row, n) for row, n in zip(report_rows(plan), kept)]
    return ds.df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
