"""Physical plans: no Python in the hot path, pushed-down bounds, bounded top-N."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from sparkboard.dataset import Dataset
from sparkboard.jobs import products
from sparkboard.jobs.common import products as product_dataset
from sparkboard.operators.filters import filter_dataset
from sparkboard.plans import shipped
from sparkboard.plans.dashboard import run_dashboard
from sparkboard.session import checkpoint_root
from sparkboard.sources import exports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_plan_has_no_python_and_limits_before_shuffle(spark, small_dir):
    result = run_dashboard(spark, product_dataset(spark, small_dir), shipped.product_dashboard())
    plan = _plan(result.values)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_top_n_uses_a_bounded_sort(spark, small_dir):
    plan = _plan(products.top_products_by_total(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_date_bounds_reach_the_scan_of_a_typed_table(spark, small_dir):
    typed = product_dataset(spark, small_dir)
    path = f"{checkpoint_root(spark)}/typed-{uuid.uuid4().hex}"
    stored = exports.materialize(typed.df, path)
    ds = Dataset(stored, typed.kinds, typed.typed, typed.order_by)
    scoped = filter_dataset(ds, (), shipped.PRODUCT_SCOPE).df.agg(F.count(F.lit(1)))
    plan = _plan(scoped)
    assert "PushedFilters: [IsNotNull(apertura_ts), GreaterThanOrEqual(apertura_ts" in plan
    assert scoped.first()[0] == products.kpi_line_count(spark, small_dir).first()[0]
