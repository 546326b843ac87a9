"""Small tables, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from emporia.operators import cube, delivery, quality
from emporia.plans import jobs
from emporia.sources import raw, schemas


def day(text):
    return dt.datetime.fromisoformat(f"{text} 12:00:00")


def test_delivery_times_count_orders_under_way(spark):
    # Delivered after 1, 3 and 3 days; one waiting for 2 days leaves the orders at risk before day 3.
    bought, as_of = "2018-03-01", "2018-03-09"
    rows = [("c1", bought, "2018-03-02", "delivered"), ("c1", bought, "2018-03-04", None), ("c1", bought, "2018-03-04", "delivered"),
            ("c1", "2018-03-07", None, "shipped"), ("c1", bought, None, "canceled"), ("c1", "2018-03-10", None, "created"),
            ("c1", bought, "2018-02-27", "delivered"), ("gone", bought, None, "shipped")]
    orders = spark.createDataFrame([(c, day(a), b and day(b), s) for c, a, b, s in rows], "customer_id string, order_purchase_timestamp timestamp_ntz, "
                                   "order_delivered_customer_date timestamp_ntz, order_status string")
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    got = {tuple(r) for r in delivery.delivery_times(orders, customers, as_of).collect()}
    assert got == {("SP", 4, 3, 1, 3, 3), (None, 1, 0, 1, None, None)}


def test_cube_counts_orders_and_persons_once(spark):
    orders = spark.createDataFrame([("o1", "a", "delivered", day("2017-05-01")), ("o2", "b", "shipped", day("2018-05-01")), ("o3", "x", None, None)],
                                   "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    payments = spark.createDataFrame([("o1", 10.0), ("o1", 5.0), ("o2", 1.005)], "order_id string, payment_value double")
    customers = spark.createDataFrame([("a", "SP", "ann"), ("b", "RJ", "ann")], "customer_id string, customer_state string, customer_unique_id string")
    items = spark.createDataFrame([("o1", "p"), ("o1", "q"), ("o1", "p"), ("o2", "q")], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, product_category_name string")
    built = cube.build_cube(orders, payments, customers, items, products)

    def figures(**chosen):
        return tuple(cube.slice_figures(built, **chosen).first())[1:3]

    assert figures() == (1, 3)
    assert figures(categories=("toys", "others")) == (1, 2) and figures(categories=("toys",)) == (1, 1)
    assert figures(years=(2017, 2018), states=("RJ",)) == (1, 1) and figures(states=("MG",)) == (0, 0)
    assert cube.all_slices(built).filter("product_category = 'others' AND customer_state = 'SP'").count() == 4


def test_shapes_and_category_names(spark, sample_dir):
    tables = {"sellers": spark.createDataFrame([("s", "1", "c", "x"), ("t", "2", None, "x")], schemas.ALL_SOURCES["sellers"])}
    assert [tuple(r) for r in quality.table_shapes(tables, {"sellers": schemas.ALL_SOURCES["sellers"]}).collect()] == [("sellers", 2, 4)]
    stored = jobs.load_category_translation(spark, sample_dir).collect()
    assert sorted(stored) == sorted(raw.read_source(spark, sample_dir, "category_translation").collect()) and len(stored) == 44
