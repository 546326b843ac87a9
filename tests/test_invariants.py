"""Invariants: idempotent cleaning, totals that add up, text properties on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporia.functions import text
from emporia.operators import cleaning, reports
from emporia.sources import raw

ALPHABET = "aAbcçÇdđĐeéÉêẽiíoóõôuúüyýñ ' -.º0123456789\t£" + text.ACCENTED


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_is_idempotent(spark, odd_dir):
    cust = raw.read_source(spark, odd_dir, "customers")
    geo = raw.read_source(spark, odd_dir, "geolocation")
    prod = raw.read_source(spark, odd_dir, "products")
    once = cleaning.stage_customers(cust)
    assert _same(cleaning.stage_customers(once), once)
    g1 = cleaning.stage_geolocation(geo)
    assert _same(cleaning.stage_geolocation(g1), g1)
    p1 = cleaning.stage_products(prod)
    assert _same(cleaning.stage_products(p1), p1)
    assert once.count() == cust.count() and g1.count() == geo.count() and p1.count() == prod.count()


def test_revenue_levels_add_up(spark, odd_dir):
    orders, payments, customers = (raw.read_source(spark, odd_dir, t) for t in ("shop_orders", "order_payments", "customers"))
    total = reports.overview_kpis(orders, payments, customers).first()
    levels = reports.revenue_over_time(orders, payments).groupBy("level").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")).collect()
    assert {r.level for r in levels} == {"month", "quarter", "year", "total"}
    for r in levels:
        assert (r.revenue, r.orders) == (total.total_revenue, total.orders)
    by_q = reports.orders_revenue_by_quarter(orders, payments).agg(F.sum("revenue"), F.sum("orders")).first()
    assert (by_q[0], by_q[1]) == (total.total_revenue, total.orders)
    cities = reports.top_cities(orders, payments, customers, n=100000).agg(F.sum("revenue")).first()[0]
    assert cities == total.total_revenue
    items, products = raw.read_source(spark, odd_dir, "order_items"), raw.read_source(spark, odd_dir, "products")
    kpi = reports.product_kpis(items, products, raw.read_source(spark, odd_dir, "sellers")).first()
    by_cat = reports.revenue_by_category(items, products).agg(F.sum("revenue"), F.sum("units")).first()
    assert (by_cat[0], by_cat[1]) == (kpi.total_price, kpi.units)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=200, max_size=200))
def test_text_properties_on_generated_names(spark, names):
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "c string")
    rows = df.select(
        "c",
        text.fold_accents("c").alias("folded"),
        text.normalize_city("c").alias("norm"),
        text.normalize_city(text.normalize_city("c")).alias("norm2"),
        text.strip_special("c").alias("stripped"),
        text.strip_special(text.strip_special("c")).alias("stripped2"),
    ).collect()
    for r in rows:
        if r.c is None:
            assert r.folded is None and r.norm is None and r.stripped is None
            continue
        assert not set(r.folded) & set(text.ACCENTED)
        assert r.norm == r.norm2
        assert re.fullmatch(r"[A-Za-z0-9 ]*", r.stripped) and r.stripped == r.stripped2
        if any(not ch.isalpha() for ch in r.folded):
            assert re.fullmatch(r"([a-z]+( [a-z]+)*)?", r.norm)
        else:
            assert r.norm == r.folded
