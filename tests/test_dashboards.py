"""Reports read from the star schema agree with the same reports read from the raw tables."""

from __future__ import annotations

import math
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from emporia.operators import dashboards, reports, warehouse
from emporia.plans.layers import stage
from emporia.sources import raw, schemas
from tests.compare import normalized


@pytest.fixture(scope="module")
def both(spark, odd_dir):
    tables = {name: raw.read_source(spark, odd_dir, name) for name in schemas.RAW_SOURCES}
    return tables, warehouse.build_gold(spark, stage(tables))


def _same(a, b):
    assert a.columns == b.columns
    got, want = normalized([tuple(r) for r in a.collect()]), normalized([tuple(r) for r in b.collect()])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            assert (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float)
                    else x == y), (g, w)


def test_order_reports(both):
    t, gold = both
    o, p, c = t["shop_orders"], t["order_payments"], t["customers"]
    _same(dashboards.overview_kpis(gold), reports.overview_kpis(o, p, c))
    _same(dashboards.orders_revenue_by_quarter(gold), reports.orders_revenue_by_quarter(o, p))
    _same(dashboards.orders_revenue_by_quarter(gold, by_year=False), reports.orders_revenue_by_quarter(o, p, by_year=False))
    _same(dashboards.revenue_over_time(gold), reports.revenue_over_time(o, p))
    _same(dashboards.payment_type_distribution(gold), reports.payment_type_distribution(p))
    _same(dashboards.top_cities(gold), reports.top_cities(o, p, c))
    _same(dashboards.delivery_performance(gold), reports.delivery_performance(o, c))


def test_item_reports(both):
    t, gold = both
    i, o, pr, s = t["order_items"], t["shop_orders"], t["products"], t["sellers"]
    _same(dashboards.price_freight_by_quarter(gold), reports.price_freight_by_quarter(i, o))
    _same(dashboards.product_kpis(gold), reports.product_kpis(i, pr, s))
    _same(dashboards.revenue_by_category(gold), reports.revenue_by_category(i, pr))
    _same(dashboards.revenue_by_price_tier(gold), reports.revenue_by_price_tier(i))
    _same(dashboards.top_bottom_categories(gold), reports.top_bottom_categories(i, pr))


def test_sliced_dashboard_matches_sliced_kpis(both):
    t, gold = both
    sliced = warehouse.slice_gold(gold, years=[2017], statuses=["delivered"])
    want = reports.sliced_overview_kpis(t["shop_orders"], t["order_payments"], t["customers"], t["order_items"],
                                        t["products"], years=[2017], statuses=["delivered"])
    _same(dashboards.overview_kpis(sliced), want)


def test_figures_are_those_of_each_report(both):
    """Joining the facts to their dimensions once changes no figure, with NULLs, repeated rows and unknown customers."""
    _, gold = both
    each = [dashboards.as_figures(report.__name__, report(gold), key) for report, key in dashboards.VISUALS.items()]
    _same(dashboards.all_figures(gold), reduce(DataFrame.unionByName, each))


def test_kept_orders_are_looked_up_once(both):
    _, gold = both
    sliced = warehouse.slice_gold(gold, years=[2017], states=["SP"])
    for name in ("fact_order_items", "fact_payments"):
        assert "customer_state" not in sliced[name]._jdf.queryExecution().optimizedPlan().toString()
