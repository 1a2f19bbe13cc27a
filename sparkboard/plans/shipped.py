"""The dashboards the product ships with, as specifications.

* ``product_dashboard``: product-line exports, scoped to May 2025.
* ``ticket_dashboard``: ticket exports, scoped to 1-27 February 2026.
* ``default_sales_dashboard``: the built-in 10-widget sales report, whose
  columns are picked from name candidates of whatever table it is given.
"""

from __future__ import annotations

from sparkboard.dataset import Dataset
from sparkboard.specs import Chart, Dashboard, DateRange, Kpi, Table

PRODUCT_SCOPE = DateRange("APERTURA", "01/05/2025", "31/05/2025")
TICKET_SCOPE = DateRange("apertura", "01/02/2026", "27/02/2026")

PRODUCT_TABLE_COLUMNS = ("APERTURA", "HORA", "PRODUCTO", "GRUPO", "CLASIFICACION",
                         "CANTIDAD", "PRECIO", "TOTAL", "MESERO")
TICKET_TABLE_COLUMNS = ("empresa", "apertura", "personas", "totalarticulos", "subtotal",
                        "total", "totalimpuesto", "pagado", "cancelado")


def product_dashboard(date_range: DateRange | None = PRODUCT_SCOPE) -> Dashboard:
    return Dashboard(
        id="productos",
        title="Ventas por producto",
        kpis=(
            Kpi("kpi_venta_total", "TOTAL", "sum", "Venta total", "currency"),
            Kpi("kpi_registros", "APERTURA", "count", "Registros", "integer"),
            Kpi("kpi_precio_promedio", "PRECIO", "avg", "Precio promedio", "number"),
            Kpi("kpi_venta_maxima", "TOTAL", "max", "Venta maxima", "currency"),
            Kpi("kpi_cantidad_total", "CANTIDAD", "sum", "Cantidad total", "integer"),
        ),
        charts=(
            Chart("chart_top_productos", "categorias", "PRODUCTO", "TOTAL", "sum", top_n=10, kind="bar"),
            Chart("chart_tendencia_diaria", "tendencia", "APERTURA", "TOTAL", "sum",
                  date_column="APERTURA", granularity="day", kind="linea"),
            Chart("chart_subtotal_por_grupo", "categorias", "GRUPO", "SUBTOTAL", "sum", top_n=10,
                  kind="barra_lateral"),
            Chart("chart_clasificacion", "composicion", "CLASIFICACION", "APERTURA", "count",
                  date_column="APERTURA", top_n=10, kind="dona"),
        ),
        table=Table("tabla_detalle_productos", PRODUCT_TABLE_COLUMNS, 100, "APERTURA", "desc"),
        date_range=date_range,
    )


def ticket_dashboard(date_range: DateRange | None = TICKET_SCOPE) -> Dashboard:
    return Dashboard(
        id="tickets",
        title="Ventas por ticket",
        kpis=(
            Kpi("kpi_venta_total", "total", "sum", "Venta total", "currency"),
            Kpi("kpi_tickets", "apertura", "count", "Tickets", "integer"),
            Kpi("kpi_ticket_promedio", "total", "avg", "Ticket promedio", "currency"),
            Kpi("kpi_personas_totales", "personas", "sum", "Personas totales", "integer"),
            Kpi("kpi_articulos_vendidos", "totalarticulos", "sum", "Articulos vendidos", "number"),
        ),
        charts=(
            Chart("chart_ventas_por_empresa", "categorias", "empresa", "total", "sum", top_n=10, kind="bar"),
            Chart("chart_tendencia_diaria", "tendencia", "apertura", "total", "sum",
                  date_column="apertura", granularity="day", kind="linea"),
            Chart("chart_ventas_por_personas", "categorias", "personas", "total", "sum", top_n=10,
                  kind="barra_lateral"),
            Chart("chart_participacion_sucursal", "composicion", "empresa", "total", "sum", top_n=10,
                  kind="dona"),
        ),
        table=Table("tabla_detalle_ventas", TICKET_TABLE_COLUMNS, 200, "apertura", "desc"),
        date_range=date_range,
    )


# Name candidates of the built-in report, in order of preference.
DATE_CANDIDATES = ("apertura", "fecha", "date")
COLUMN_CANDIDATES = {
    "apertura": ("apertura", "fecha"),
    "total": ("total", "subtotal"),
    "subtotal": ("subtotal", "total"),
    "personas": ("personas",),
    "total_articulos": ("totalarticulos", "total"),
    "pagado": ("pagado", "cancelado"),
    "empresa": ("empresa",),
    "cancelado": ("cancelado",),
}


def pick_columns(ds: Dataset) -> dict[str, str | None]:
    """The first candidate name present in ``ds`` for each report role.

    A date role with no candidate falls back to the first date column; any
    other role with no candidate stays unset, so its widget reports an error.
    """
    picked: dict[str, str | None] = {}
    for role, names in COLUMN_CANDIDATES.items():
        found = next((ds.resolve(n) for n in names if ds.resolve(n) is not None), None)
        if found is None and role == "apertura":
            found = next((ds.resolve(n) for n in DATE_CANDIDATES if ds.resolve(n) is not None), None)
            if found is None and ds.date_columns():
                found = ds.date_columns()[0]
        picked[role] = found
    return picked


def default_sales_dashboard(ds: Dataset, date_range: DateRange | None = None) -> Dashboard:
    """The built-in sales report bound to the columns of ``ds``."""
    c = pick_columns(ds)
    table_columns = tuple(v for v in (c["empresa"], c["apertura"], c["personas"], c["subtotal"],
                                      c["total_articulos"], c["total"], c["pagado"], c["cancelado"])
                          if v is not None)
    return Dashboard(
        id="ventas-modular",
        title="Dashboard Ventas Modular",
        kpis=(
            Kpi("kpi_venta_total", c["total"], "sum", "Venta total", "currency"),
            Kpi("kpi_registros", c["apertura"], "count", "Registros", "integer"),
            Kpi("kpi_promedio_personas", c["personas"], "avg", "Promedio personas", "number"),
            Kpi("kpi_venta_maxima", c["total"], "max", "Venta maxima", "currency"),
            Kpi("kpi_articulos_vendidos", c["total_articulos"], "sum", "Articulos vendidos", "integer"),
        ),
        charts=(
            Chart("chart_venta_por_personas", "categorias", c["personas"], c["total"], "sum", top_n=10),
            Chart("chart_tendencia_diaria", "tendencia", c["apertura"], c["total"], "sum",
                  date_column=c["apertura"], granularity="day", kind="linea"),
            Chart("chart_subtotal_personas", "categorias", c["personas"], c["subtotal"], "sum", top_n=10,
                  kind="barra_lateral"),
            Chart("chart_estado_pago", "composicion", c["pagado"], c["apertura"], "count",
                  date_column=c["apertura"], top_n=10, kind="dona"),
        ),
        table=Table("tabla_detalle_ventas", table_columns, 100, c["apertura"], "desc"),
        date_range=date_range,
    )
