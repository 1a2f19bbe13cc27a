"""Dashboard specifications: filters, date ranges and widgets.

These are small frozen dataclasses held on the driver. They describe *what*
to compute; ``sparkboard.plans.dashboard`` turns them into lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field

AGGREGATIONS = ("count", "sum", "avg", "min", "max")
TEXT_OPERATORS = ("eq", "neq", "contains", "in")
COMPARISONS = ("eq", "neq", "gt", "gte", "lt", "lte")

# Chart kinds and the analysis mode each one runs.
CATEGORY_CHARTS = ("bar", "barra_lateral", "radar", "linea")
COMPOSITION_CHARTS = ("pie", "dona", "polar")
SCATTER_CHARTS = ("puntos",)

DEFAULT_TOP_N = 12
DEFAULT_POINTS = 150
DEFAULT_PAGE_SIZE = 100
DEFAULT_SUGGESTIONS = 30


def count_or(value, default: int) -> int:
    """``value`` as a count of at least 1, or the default where it is no number."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return default
    return max(1, number)


@dataclass(frozen=True)
class Filter:
    """``column operator value``; ``values`` holds the items of an ``in`` list."""

    column: str | None
    operator: str | None = "eq"
    value: object = None
    values: tuple | None = None

    def normalized_operator(self) -> str:
        return str(self.operator or "eq").strip().lower() or "eq"

    def items(self) -> list:
        """The literal items, from ``values`` if given, else from ``value``."""
        if self.values:
            return [v for v in self.values]
        if isinstance(self.value, (list, tuple)):
            return list(self.value)
        return [] if self.value is None else [self.value]


@dataclass(frozen=True)
class DateRange:
    """Inclusive range on a date column; a date-only end covers its whole day.

    ``enabled=None`` means the range is on when it has a bound.
    """

    column: str | None = None
    start: str | None = None
    end: str | None = None
    enabled: bool | None = None

    def is_on(self) -> bool:
        has_bound = bool(str(self.start or "").strip() or str(self.end or "").strip())
        return has_bound if self.enabled is None else bool(self.enabled) and has_bound


@dataclass(frozen=True)
class Kpi:
    id: str
    column: str | None
    aggregation: str = "sum"
    title: str = ""
    format: str = "number"


@dataclass(frozen=True)
class Chart:
    """A chart widget.

    ``mode`` is ``categorias`` (top-N by value), ``composicion`` (top-N with
    shares), ``tendencia`` (per date bucket) or ``scatter`` (x, y points).
    """

    id: str
    mode: str
    x_column: str | None = None
    y_column: str | None = None
    aggregation: str = "sum"
    date_column: str | None = None
    granularity: str = "day"
    top_n: int = DEFAULT_TOP_N
    point_limit: int = DEFAULT_POINTS
    filters: tuple[Filter, ...] = ()
    kind: str = "bar"


@dataclass(frozen=True)
class Table:
    id: str
    columns: tuple[str, ...] = ()
    limit: int = DEFAULT_PAGE_SIZE
    sort_by: str | None = None
    sort_dir: str = "desc"
    filters: tuple[Filter, ...] = ()


@dataclass(frozen=True)
class Dashboard:
    id: str
    kpis: tuple[Kpi, ...] = ()
    charts: tuple[Chart, ...] = ()
    table: Table | None = None
    filters: tuple[Filter, ...] = ()
    date_range: DateRange | None = None
    title: str = ""
    extra: dict = field(default_factory=dict)

    def widget_ids(self) -> list[str]:
        ids = [k.id for k in self.kpis] + [c.id for c in self.charts]
        if self.table is not None:
            ids.append(self.table.id)
        return ids
