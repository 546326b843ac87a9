"""Typed loads, fiscal calendar, dashboards from the warehouse, and planted orphans: small cases worked by hand."""

from __future__ import annotations

import datetime as dt

from emporia.operators import loading, warehouse
from emporia.plans import jobs, warehouse_jobs
from emporia.sources import schemas


def test_every_value_is_accounted_for(spark):
    frames = {name: spark.createDataFrame([], schema) for name, schema in
              zip(loading.COLUMN_TYPES, (schemas.CUSTOMERS, schemas.SELLERS, schemas.PRODUCTS, schemas.RAW_SOURCES["shop_orders"],
                                         schemas.RAW_SOURCES["order_items"], schemas.RAW_SOURCES["order_payments"]))}
    # Made-up rows, one fault each.
    frames["dim_customers"] = spark.createDataFrame(
        [("c1", "u", "01037", "x", "SP   "), ("c2", "u", " ", None, "SPX"), ("c3", "u" * 51, "1A", "x", None)], schemas.CUSTOMERS)
    frames["fact_payments"] = spark.createDataFrame(
        [("o", 1, "voucher", None, 9999999999.994), ("o", 2, "voucher", 1, 9999999999.996), ("o", 3, None, 1, None)], schemas.RAW_SOURCES["order_payments"])
    got = {(r.table_name, r.column_name): (r.loaded, r.nulls, r.rejected) for r in loading.account(frames).collect()}
    assert got["dim_customers", "customer_state"] == (1, 1, 1)
    assert got["dim_customers", "customer_zip_code_prefix"] == (1, 1, 1)
    assert got["dim_customers", "customer_unique_id"] == (2, 0, 1)
    assert got["dim_customers", "customer_city"] == (2, 1, 0)
    assert got["fact_payments", "payment_value"] == (1, 1, 1)
    assert got["fact_payments", "payment_installments"] == (2, 1, 0)
    assert got["dim_sellers", "seller_id"] == (0, 0, 0)
    assert loading.convert("fact_payments", frames["fact_payments"]).dtypes[-1] == ("payment_value", "decimal(12,2)")


def test_fiscal_calendar_counts_each_date_role(spark):
    day = dt.datetime(2017, 3, 31, 23, 59)
    orders = spark.createDataFrame([("o1", None, None, day, day + dt.timedelta(1), None, None, dt.date(2017, 4, 1)),
                                    ("o2", None, None, day, None, None, None, None)], schemas.RAW_SOURCES["shop_orders"])
    items = spark.createDataFrame([("o1", 1, "p", "s", day, 1.0, 1.0)] * 2, schemas.RAW_SOURCES["order_items"])
    rows = {r.date_key: r for r in warehouse.fiscal_calendar(spark, orders, items, first_month=4).collect()}
    assert len(rows) == 1096
    march, april = rows[20170331], rows[20170401]
    assert (march.fiscal_year, march.fiscal_quarter, march.fiscal_month, march.purchased, march.shipping_due) == (2017, 4, 12, 2, 2)
    assert (april.fiscal_year, april.fiscal_quarter, april.fiscal_month, april.approved, april.promised) == (2018, 1, 1, 1, 1)
    assert rows[20160101].purchased == 0


def test_dashboards_follow_the_slicers(spark, sample_dir):
    chosen = {"years": (2017,), "states": (), "statuses": ("delivered",), "categories": ("others", "camping_trilha")}
    figures = {(r.report, r.label, r.measure): r.value
               for r in warehouse_jobs.warehouse_dashboards(spark, sample_dir, **chosen).collect()}
    expected = jobs.sliced_overview_kpis(spark, sample_dir, **chosen).first()
    assert expected.orders > 0
    for measure, value in expected.asDict().items():
        assert figures["overview_kpis", "", measure] == float(value)
    categories = {label for report, label, _ in figures if report == "revenue_by_category"}
    assert categories and categories <= {"others", "camping_trilha"}
    units = sum(v for (report, _, measure), v in figures.items() if (report, measure) == ("revenue_by_category", "units"))
    assert units == figures["product_kpis", "", "units"]


def test_planted_orphans_are_counted(spark):
    from tests import golden

    gold = warehouse.build_gold(spark, golden.frames(spark))
    gold["dim_customers"] = gold["dim_customers"].filter("customer_id <> 'c1'")
    with_c1 = golden.frames(spark)["shop_orders"].filter("customer_id = 'c1'").count()
    got = {(r.table_name, r.column_name): r.orphan_count for r in warehouse.gold_orphan_keys(gold).collect()}
    assert with_c1 and got["fact_orders", "customer_key"] == with_c1
    assert sum(got.values()) == with_c1
