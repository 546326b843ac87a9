"""Hand-worked results on the golden marketplace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporia.operators import cleaning, quality, reports, warehouse
from emporia.plans.layers import stage
from tests import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden.frames(spark)


def test_profile_counts_zero_as_missing(g):
    prof = {(r.table_name, r.column_name): r.missing_count for r in quality.profile_missing(
        {k: v for k, v in g.items() if k != "category_translation"}).collect()}
    assert len(prof) == 46
    for key in [("order_items", "freight_value"), ("order_payments", "payment_installments"),
                ("order_payments", "payment_value"), ("products", "product_weight_g")]:
        assert prof[key] == 1
    prof_nz = {(r.table_name, r.column_name): r.missing_count for r in quality.profile_missing(
        {k: v for k, v in g.items() if k != "category_translation"}, zero_is_missing=False).collect()}
    assert prof_nz[("order_items", "freight_value")] == 0
    assert prof_nz[("products", "product_category_name")] == 1


def test_duplicate_keys(g):
    dups = {(r.table_name, r.key_value): r.duplicate_count for r in quality.duplicate_keys_all(g).collect()}
    assert dups == {("order_reviews", "r1"): 2, ("order_items", "o1"): 2, ("order_payments", "o1"): 2,
                    ("geolocation", "01037"): 3, ("geolocation", "06900"): 2}


def test_distinct_city_steps(g):
    rows = {(r.table_name, r.stage): r.distinct_cities for r in
            quality.distinct_city_counts(g["customers"], g["geolocation"]).collect()}
    assert rows[("geolocation", "raw")] == 7
    assert rows[("geolocation", "folded")] == 6
    assert rows[("geolocation", "normalized")] == 4
    assert rows[("customers", "raw")] == 3 and rows[("customers", "cleaned")] == 2


def test_item_payment_order_audits(g):
    assert tuple(quality.audit_order_items(g["order_items"]).first()) == (0, 0, 1)
    issues = quality.payment_issues(g["order_payments"]).collect()
    assert [(r.order_id, r.payment_type_issue, r.payment_value_issue) for r in issues] == [("o4", "Invalid payment_type", None)]
    assert tuple(quality.audit_orders(g["shop_orders"]).first()) == (0, 0, 1, 1, 1, 1, 1, 1, 1)


def test_categories_staged_and_translated(g):
    got = {r.product_id: r.product_category_name for r in
           cleaning.translate_categories(g["products"], g["category_translation"]).collect()}
    assert got == {"p1": "health_beauty", "p2": "others", "p3": "sem_traducao"}


def test_delivery_metrics(g):
    got = {r.order_id: (r.delivery_delay_days, r.actual_delivery_time_days)
           for r in warehouse.order_delivery_metrics(g["shop_orders"]).collect()}
    assert got == {"o1": (-5, 4), "o2": (2, 10), "o4": (2, 2), "o3": (None, None), "o5": (None, None)}


def test_fact_orders_and_items(spark, g):
    staged = stage(g)
    gold = warehouse.build_gold(spark, staged)
    fo = {r.order_id: r for r in gold["fact_orders"].collect()}
    assert len(fo) == 5
    assert fo["o4"].customer_key is None
    assert fo["o3"].order_purchase_date_key == 20181231
    assert fo["o3"].order_approved_date_key is None and fo["o3"].order_estimated_delivery_date_key is None
    assert sorted(r.order_key for r in fo.values()) == [1, 2, 3, 4, 5]
    items = gold["fact_order_items"].collect()
    assert len(items) == 5
    o3 = [r for r in items if r.order_id == "o3"][0]
    o4 = [r for r in items if r.order_id == "o4"][0]
    assert o3.shipping_limit_date_key is None
    assert o4.product_key is None and o4.seller_key is None
    assert o4.freight_value == Decimal("-1.00")


def test_overview_and_quarters(g):
    k = reports.overview_kpis(g["shop_orders"], g["order_payments"], g["customers"]).first()
    assert (k.total_revenue, k.customers, k.orders) == (Decimal("559.00"), 2, 5)
    assert k.avg_order_value == pytest.approx(111.8)
    q = {(r.year, r.quarter): (r.orders, r.revenue) for r in
         reports.orders_revenue_by_quarter(g["shop_orders"], g["order_payments"]).collect()}
    assert q == {(2017, 1): (1, Decimal("220.00")), (2017, 2): (1, Decimal("40.00")),
                 (2018, 2): (1, Decimal("29.00")), (2018, 4): (1, Decimal("270.00")), (None, None): (1, Decimal("0.00"))}


def test_top_cities(g):
    rows = reports.top_cities(g["shop_orders"], g["order_payments"], g["customers"]).collect()
    assert [(r.rank, r.customer_city, r.revenue) for r in rows] == [
        (1, "rio de janeiro", Decimal("270.00")), (2, "sao paulo", Decimal("260.00")), (3, None, Decimal("29.00"))]
    assert rows[-1].cumulative_share == pytest.approx(1.0)


def test_product_kpis_and_tiers(g):
    k = reports.product_kpis(g["order_items"], g["products"], g["sellers"]).first()
    assert tuple(k) == (5, Decimal("520.00"), 3, 3, 2)
    tiers = {r.price_tier: r.revenue for r in reports.revenue_by_price_tier(g["order_items"]).collect()}
    assert tiers == {"Low": Decimal("70.00"), "Mid": Decimal("200.00"), "High": Decimal("250.00")}


def test_seller_correction(g):
    fixed = {r.seller_id: r.seller_city for r in
             cleaning.stage_sellers(g["sellers"], [("s2", "rio de janeiro")]).collect()}
    assert fixed == {"s1": "sao paulo", "s2": "rio de janeiro"}
    with pytest.raises(ValueError):
        cleaning.stage_sellers(g["sellers"], [("s2", "a"), ("s2", "b")])
    assert cleaning.stage_sellers(g["sellers"]).collect() == g["sellers"].collect()


def test_calendar_weeks(spark):
    cal = {r.date_value: (r.week_of_year, r.weekday) for r in
           warehouse.dim_date(spark, dt.date(2000, 12, 31), dt.date(2018, 12, 31)).collect()}
    assert cal[dt.date(2016, 1, 1)] == (1, 6)
    assert cal[dt.date(2016, 1, 3)] == (2, 1)
    assert cal[dt.date(2016, 2, 29)] == (10, 2)
    assert cal[dt.date(2017, 1, 1)] == (1, 1)
    assert cal[dt.date(2018, 12, 31)] == (53, 2)
    assert cal[dt.date(2000, 12, 31)] == (54, 1)
    assert warehouse.dim_date(spark).count() == 1096


@pytest.mark.parametrize("raw,folded,normalized", [
    ("  São Paulo ", "sao paulo", "sao paulo"),
    ("olho d'água", "olho d'agua", "olho d agua"),
    ("4º centenário", "4º centenario", "centenario"),
    ("sa£o paulo", "sa£o paulo", "sa o paulo"),
    ("birigüi", "birigüi", "birigüi"),
    ("vila birigüi", "vila birigüi", "vila birig i"),
    ("Đà Nẵng", "da nang", "da nang"),
    ("...", "...", ""),
    (None, None, None),
])
def test_city_cleaning_edge_cases(spark, raw, folded, normalized):
    from emporia.functions import text
    df = spark.createDataFrame([(raw,)], "c string")
    row = df.select(text.fold_accents("c").alias("f"), text.normalize_city("c").alias("n")).first()
    assert (row.f, row.n) == (folded, normalized)


def test_fiscal_periods(spark):
    cal = warehouse.add_fiscal_periods(warehouse.dim_date(spark), first_month=7)
    row = cal.filter(F.col("date_value") == dt.date(2017, 7, 1)).first()
    assert (row.fiscal_year, row.fiscal_quarter, row.fiscal_month) == (2018, 1, 1)
    row = cal.filter(F.col("date_value") == dt.date(2017, 6, 30)).first()
    assert (row.fiscal_year, row.fiscal_quarter, row.fiscal_month) == (2017, 4, 12)
    same = warehouse.add_fiscal_periods(warehouse.dim_date(spark)).filter("fiscal_year != year or fiscal_month != month")
    assert same.count() == 0


def test_slice_gold_carries_orders_to_items_and_payments(spark, g):
    gold = warehouse.build_gold(spark, stage(g))
    sliced = warehouse.slice_gold(gold, years=[2017], categories=["beleza_saude"])
    assert {r.order_id for r in sliced["fact_orders"].collect()} == {"o1"}
    assert {r.order_id for r in sliced["fact_payments"].collect()} == {"o1"}
    assert sliced["fact_order_items"].count() == 2
    assert warehouse.slice_gold(gold)["fact_orders"].count() == 5


def test_sliced_kpis(g):
    args = (g["shop_orders"], g["order_payments"], g["customers"], g["order_items"], g["products"])
    everything = reports.sliced_overview_kpis(*args).first()
    assert tuple(everything) == tuple(reports.overview_kpis(*args[:3]).first())
    k = reports.sliced_overview_kpis(*args, years=[2017], statuses=["delivered"], categories=["beleza_saude"]).first()
    assert (k.total_revenue, k.customers, k.orders) == (Decimal("220.00"), 1, 1)
    k = reports.sliced_overview_kpis(*args, states=["RJ"]).first()
    assert (k.total_revenue, k.orders) == (Decimal("270.00"), 2)
    k = reports.sliced_overview_kpis(*args, categories=["others"]).first()
    assert (k.total_revenue, k.orders) == (Decimal("40.00"), 1)


def test_cancellation_and_handoff(g):
    rows = {(r.customer_state, r.year, r.quarter): (r.orders, r.canceled_orders) for r in
            reports.order_cancellation_by_state(g["shop_orders"], g["customers"]).collect()}
    assert rows[(None, 2018, 2)] == (1, 0)
    assert sum(o for o, _ in rows.values()) == 5
    late = {r.seller_id: (r.items, r.late_handoffs) for r in
            reports.seller_handoff_lateness(g["order_items"], g["shop_orders"]).collect()}
    # o1 hands off 2017-01-03 09:00, before its limit 2017-01-04; o3 has no hand-off.
    assert late["s1"] == (3, 0)
    assert late["s2"] == (1, 0)
    assert late["s9"] == (1, 0)


def test_late_delivery_routes(g):
    rows = {(r.seller_state, r.customer_state): (r.delivered_orders, r.late_orders) for r in
            reports.late_delivery_by_route(g["order_items"], g["sellers"], g["shop_orders"], g["customers"]).collect()}
    # o1 ships from SP to SP on time; o2 from RJ to SP two days late; o4 has
    # unknown seller and customer and is late; o3 and o5 are not delivered.
    assert rows == {("SP", "SP"): (1, 0), ("RJ", "SP"): (1, 1), (None, None): (1, 1)}


def test_delivery_promise(g):
    rows = {(r.customer_state, r.purchase_month.isoformat()): tuple(r)[2:] for r in
            reports.delivery_promise_accuracy(g["shop_orders"], g["customers"]).collect()}
    assert rows == {("SP", "2017-01-01"): (1, 5.0, 0, None), ("SP", "2017-04-01"): (1, -2.0, 1, 2.0),
                    (None, "2018-05-01"): (1, -2.0, 1, 2.0)}
