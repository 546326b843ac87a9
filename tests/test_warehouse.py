"""Dimensions, facts, keys and load checks."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from emporia.operators import cleaning, warehouse
from emporia.operators.keys import add_surrogate_key
from emporia.plans import jobs
from emporia.sources import raw
from tests.compare import SOURCE_TABLES, normalized


def test_surrogate_keys_are_dense_on_many_partitions(spark, tmp_path):
    # Repeated rows (a group of copies) and several files / partitions.
    rows = [(i % 7, "same") for i in range(3000)] + [(None, "copy")] * 500
    spark.createDataFrame(rows, "a int, b string").repartition(6).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    assert df.rdd.getNumPartitions() >= 1
    keyed = add_surrogate_key(df, "k")
    keys = [r.k for r in keyed.select("k").collect()]
    assert sorted(keys) == list(range(1, 3501))
    again = sorted((r.k, r.a, r.b) for r in keyed.collect())
    assert again == sorted((r.k, r.a, r.b) for r in keyed.collect())


def test_surrogate_keys_hold_when_the_split_layout_changes(spark, tmp_path):
    spark.range(4000).repartition(5).write.parquet(str(tmp_path / "t"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        for condition in ("true", "id % 3 = 0"):
            keyed = add_surrogate_key(spark.read.parquet(str(tmp_path / "t")).filter(condition), "k")
            seen = set()
            for parts in ("1", "3", "40"):
                # As if executors had joined: the same query is split into other tasks.
                spark.conf.set("spark.sql.files.minPartitionNum", parts)
                spark.conf.set("spark.sql.files.maxPartitionBytes", str(200_000 // int(parts)))
                rows = keyed.filter("k > 0").collect()
                assert sorted(r.k for r in rows) == list(range(1, len(rows) + 1))
                seen.add(frozenset((r.k, r.id) for r in rows))
            assert len(seen) == 1 and len(rows) in (4000, 1334)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        for name, value in before.items():
            spark.conf.set(name, value)


def test_surrogate_keys_continue_after_base(spark):
    df = spark.range(10).toDF("x")
    base = spark.createDataFrame([(41,)], "m long")
    assert sorted(r.k for r in add_surrogate_key(df, "k", base=base).collect()) == list(range(42, 52))


@pytest.mark.parametrize("bad_row", [
    (None, "u", "01037", "x", "SP"),
    ("c1", "u", "01037", "x", "SP"),
    ("c7", "u", "01037", "x", "SPX"),
    ("c8", "u", "01A37", "x", "SP"),
])
def test_dim_customers_refuses_bad_rows(spark, bad_row):
    good = [("c1", "u", "01037", "x", "SP"), ("c2", "u", "", "y", "RJ")]
    df = spark.createDataFrame(good + [bad_row], raw.schemas.CUSTOMERS)
    with pytest.raises(warehouse.LoadError):
        warehouse.dim_customers(df)
    ok = warehouse.dim_customers(spark.createDataFrame(good, raw.schemas.CUSTOMERS)).collect()
    assert {r.customer_id: r.customer_zip_code_prefix for r in ok} == {"c1": 1037, "c2": None}


def test_fact_order_items_refuses_nothing_but_overflowing_price(spark):
    items = spark.createDataFrame([("o1", 1, "p", "s", None, 1.0e8, 1.0)], raw.schemas.ORDER_ITEMS)
    dp = spark.createDataFrame([], "product_id string, product_key long")
    ds = spark.createDataFrame([], "seller_id string, seller_key long")
    with pytest.raises(Exception):
        warehouse.fact_order_items(items, dp, ds).collect()


def _duck(source_dir, sql):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_gold_tables_match_brute_force(spark, sample_dir, odd_dir, which):
    src = sample_dir if which == "sample" else odd_dir
    fo = jobs.fact_orders(spark, src)
    assert sorted(r.order_key for r in fo.select("order_key").collect()) == list(range(1, fo.count() + 1))
    dc = jobs.dim_customers(spark, src)
    keyed = fo.join(dc.select("customer_key", "customer_id"), "customer_key", "left")
    got = normalized([(r.order_id, r.customer_id, r.order_purchase_date_key, r.delivery_delay_days)
                      for r in keyed.collect()])
    want = normalized(_duck(src, """
        SELECT o.order_id, c.customer_id,
               CASE WHEN o.order_purchase_timestamp BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '2018-12-31'
                    THEN year(o.order_purchase_timestamp)*10000 + month(o.order_purchase_timestamp)*100 + day(o.order_purchase_timestamp) END,
               CAST(o.order_delivered_customer_date AS DATE) - o.order_estimated_delivery_date
        FROM shop_orders o LEFT JOIN customers c USING (customer_id)"""))
    assert got == want

    fi = jobs.fact_order_items(spark, src)
    dp, ds = jobs.dim_products(spark, src), jobs.dim_sellers(spark, src)
    back = (fi.join(dp.select("product_key", "product_id"), "product_key", "left")
            .join(ds.select("seller_key", "seller_id"), "seller_key", "left"))
    got = normalized([(r.order_id, r.order_item_id, r.product_id, r.seller_id, r.price, r.freight_value)
                      for r in back.collect()])
    want = normalized(_duck(src, """
        SELECT i.order_id, i.order_item_id, p.product_id, s.seller_id,
               CAST(round(i.price, 2) AS DECIMAL(10,2)), CAST(round(i.freight_value, 2) AS DECIMAL(10,2))
        FROM order_items i LEFT JOIN products p USING (product_id) LEFT JOIN sellers s USING (seller_id)"""))
    assert got == want
    assert fi.select(F.count_distinct("order_item_key")).first()[0] == fi.count()

    fp = jobs.fact_payments(spark, src)
    assert sorted(r.payment_key for r in fp.collect()) == list(range(1, fp.count() + 1))


def test_gold_checks_are_clean(spark, odd_dir):
    cons = jobs.gold_constraint_check(spark, odd_dir).collect()
    assert cons and all(r.violations == 0 for r in cons)
    orphans = jobs.gold_orphan_keys(spark, odd_dir).collect()
    assert len(orphans) == 9 and all(r.orphan_count == 0 for r in orphans)


def test_dim_products_decimals(spark, sample_dir):
    dp = jobs.dim_products(spark, sample_dir)
    assert dict(dp.dtypes)["product_weight_g"] == "decimal(10,2)"
    staged = cleaning.stage_products(raw.read_source(spark, sample_dir, "products"))
    assert dp.count() == staged.count()


def test_load_table_casts_by_name_and_refuses_overflow(spark, tmp_path):
    from pyspark.sql import types as T

    from emporia.sources import store

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("price", T.DecimalType(10, 2))])
    df = spark.createDataFrame([(1.5, "a"), (2.25, "b")], "price double, id string")
    store.load_table(df, schema, str(tmp_path / "ok"))
    back = spark.read.parquet(str(tmp_path / "ok"))
    assert back.columns == ["id", "price"] and dict(back.dtypes)["price"] == "decimal(10,2)"
    too_big = spark.createDataFrame([("c", 1.0e8)], "id string, price double")
    with pytest.raises(Exception):
        store.load_table(too_big, schema, str(tmp_path / "bad"))


def test_constraint_check_on_any_tables(spark):
    df = spark.createDataFrame([(1, "ab"), (1, None), (None, "abcd")], "k int, name string")
    rows = {(r.column_name, r.check_name): r.violations for r in warehouse.gold_constraint_check(
        {"t": df}, primary_keys={"t": "k"}, not_null=[("t", "name")], max_length=[("t", "name", 3)]).collect()}
    assert rows == {("k", "primary_key"): 3, ("name", "not_null"): 1, ("name", "max_length"): 1}
