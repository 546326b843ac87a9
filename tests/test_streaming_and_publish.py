"""Streaming restarts, versioned publishing, incremental merge, forecast and model."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporia.operators import forecast, quality
from emporia.plans import warehouse_jobs
from emporia.session import checkpoint_root, workspace
from emporia.sources import raw, schemas, store
from emporia.streaming import feeds


def _split_feed(source_dir: str, table: str, folder, parts: int) -> list[str]:
    """Write a source as ``parts`` Parquet files, in row order."""
    t = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_order_ingest_restarts_without_loss_or_doubles(spark, odd_dir, tmp_path):
    feed = tmp_path / "feed"
    all_parts = _split_feed(odd_dir, "shop_orders", str(tmp_path / "all"), 4)
    os.makedirs(feed)
    target, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    # First run sees two files; the "stop" is the end of that run.
    for p in all_parts[:2]:
        os.link(p, feed / os.path.basename(p))
    feeds.ingest_orders(spark, str(feed), target, ckpt, files_per_batch=1).awaitTermination()
    # The rest arrives; the restart resumes from the checkpoint.
    for p in all_parts[2:]:
        os.link(p, feed / os.path.basename(p))
    feeds.ingest_orders(spark, str(feed), target, ckpt, files_per_batch=1).awaitTermination()
    feeds.ingest_orders(spark, str(feed), target, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(target)
    src = raw.read_source(spark, odd_dir, "shop_orders")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_payment_validation_routes_each_row_once(spark, odd_dir, tmp_path):
    _split_feed(odd_dir, "order_payments", str(tmp_path / "feed"), 3)
    ok, bad, ckpt = str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    for _ in range(2):
        for q in feeds.validate_payments(spark, str(tmp_path / "feed"), ok, bad, ckpt, files_per_batch=1):
            q.awaitTermination()
    src = raw.read_source(spark, odd_dir, "order_payments")
    good, quarantine = spark.read.parquet(ok), spark.read.parquet(bad)
    assert good.count() + quarantine.count() == src.count()
    assert quarantine.count() == quality.payment_issues(src).count()
    assert quarantine.select(src.columns).union(good).exceptAll(src).count() == 0


def test_daily_revenue_stream_equals_batch(spark, odd_dir, tmp_path):
    _split_feed(odd_dir, "order_payments", str(tmp_path / "feed"), 3)
    orders = raw.read_source(spark, odd_dir, "shop_orders")
    target, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    for _ in range(2):
        feeds.daily_revenue(spark, str(tmp_path / "feed"), orders, target, ckpt, files_per_batch=1).awaitTermination()
    got = store.read_current(spark, target, "daily")
    pays = raw.read_source(spark, odd_dir, "order_payments")
    want = (pays.join(orders.filter(F.col("order_purchase_timestamp").isNotNull()), "order_id")
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum(F.round("payment_value", 2).cast("decimal(12,2)")), F.lit(0)).cast("decimal(22,2)").alias("revenue")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _stored_both_ways(spark, tmp_path, tables: dict) -> list[str]:
    """Two source folders with these tables: each a single file in one, a folder of files in the other."""
    for name, rows in tables.items():
        whole = spark.createDataFrame(rows, schemas.ALL_SOURCES[name])
        whole.repartition(3).write.parquet(str(tmp_path / "folders" / f"{name}.parquet"))
        os.makedirs(tmp_path / "files", exist_ok=True)
        pq.write_table(whole.toArrow(), tmp_path / "files" / f"{name}.parquet")
    return [str(tmp_path / "files"), str(tmp_path / "folders")]


ORDERS = [(f"o{i}", f"c{i}", "shipped", datetime(2018, 1, 1 + i % 3), None, None, None, None) for i in range(9)]
PAYMENTS = [(f"o{i}", 1, "voucher", 1, -1.0 if i == 4 else 2.5) for i in range(9)]


def test_daily_revenue_reads_files_and_folders(spark, tmp_path):
    for source in _stored_both_ways(spark, tmp_path, {"shop_orders": ORDERS, "order_payments": PAYMENTS}):
        for _ in range(2):
            got = {tuple(r) for r in feeds.streaming_daily_revenue(spark, source).collect()}
            assert got == {(date(2018, 1, 1), 3, Decimal("7.50")), (date(2018, 1, 2), 3, Decimal("4.00")), (date(2018, 1, 3), 3, Decimal("7.50"))}


def test_order_ingest_reads_files_and_folders(spark, tmp_path):
    for source in _stored_both_ways(spark, tmp_path, {"shop_orders": ORDERS}):
        for _ in range(2):
            assert sorted(map(tuple, feeds.streaming_order_ingest(spark, source).collect())) == ORDERS


def test_payment_validation_reads_files_and_folders(spark, tmp_path):
    for source in _stored_both_ways(spark, tmp_path, {"order_payments": PAYMENTS}):
        for _ in range(2):
            assert [tuple(r)[4:] for r in feeds.streaming_payment_validation(spark, source).collect()] == [PAYMENTS[4]]


def _lose_each(spark, source: str, tmp_path):
    """First the tables built from this source are out of reach, then the progress of all streams."""
    for place in (workspace(spark, source), f"{checkpoint_root(spark)}/emporia-streams"):
        place = place.removeprefix("file:")
        os.rename(place, tmp_path / f"lost-{os.path.basename(place)}")
        yield


def _write_feed(spark, table: str, rows: list, path) -> None:
    os.makedirs(path.parent, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schemas.ALL_SOURCES[table]).toArrow(), path)


def test_order_ingest_recovers_lost_tables_and_progress(spark, tmp_path):
    feed = tmp_path / "in" / "shop_orders.parquet"
    _write_feed(spark, "shop_orders", ORDERS[:3], feed / "0.parquet")
    assert sorted(map(tuple, feeds.streaming_order_ingest(spark, str(feed.parent)).collect())) == ORDERS[:3]
    for n, _ in enumerate(_lose_each(spark, str(feed.parent), tmp_path), 1):
        _write_feed(spark, "shop_orders", ORDERS[3 * n:3 * n + 3], feed / f"{n}.parquet")
        for _ in range(2):
            assert sorted(map(tuple, feeds.streaming_order_ingest(spark, str(feed.parent)).collect())) == ORDERS[:3 * n + 3]


def test_payment_validation_recovers_lost_tables_and_progress(spark, tmp_path):
    feed = tmp_path / "in" / "order_payments.parquet"
    bad = [(f"o{i}", 1, "voucher", 1, -1.0) for i in range(3)]
    _write_feed(spark, "order_payments", [bad[0], PAYMENTS[0]], feed / "0.parquet")
    assert [tuple(r)[4:] for r in feeds.streaming_payment_validation(spark, str(feed.parent)).collect()] == bad[:1]
    for n, _ in enumerate(_lose_each(spark, str(feed.parent), tmp_path), 1):
        _write_feed(spark, "order_payments", [bad[n], PAYMENTS[n]], feed / f"{n}.parquet")
        for _ in range(2):
            quarantine = feeds.streaming_payment_validation(spark, str(feed.parent))
            assert sorted(tuple(r)[4:] for r in quarantine.collect()) == bad[:n + 1]
            passed = os.path.dirname(os.path.dirname(quarantine.inputFiles()[0])) + "/bronze_payments"
            assert sorted(map(tuple, spark.read.parquet(passed).collect())) == PAYMENTS[:n + 1]


def test_daily_revenue_recovers_lost_tables_and_progress(spark, tmp_path):
    feed = tmp_path / "in" / "order_payments.parquet"
    _write_feed(spark, "shop_orders", ORDERS, feed.parent / "shop_orders.parquet")
    _write_feed(spark, "order_payments", PAYMENTS[:3], feed / "0.parquet")
    assert feeds.streaming_daily_revenue(spark, str(feed.parent)).agg(F.sum("payments")).first()[0] == 3
    for n, _ in enumerate(_lose_each(spark, str(feed.parent), tmp_path), 1):
        for _ in range(2):
            assert feeds.streaming_daily_revenue(spark, str(feed.parent)).agg(F.sum("payments")).first()[0] == 3


def test_refresh_publishes_checked_identical_versions(spark, sample_dir):
    first = {r.table_name: r.row_count for r in warehouse_jobs.refresh_warehouse(spark, sample_dir).collect()}
    root = warehouse_jobs.gold_root(spark, sample_dir)
    v1 = store.current_version(spark, root)
    second = {r.table_name: r.row_count for r in warehouse_jobs.refresh_warehouse(spark, sample_dir).collect()}
    v2 = store.current_version(spark, root)
    assert first == second and v1 != v2
    assert first["dim_date"] == 1096
    assert first["fact_order_items"] == raw.read_source(spark, sample_dir, "order_items").count()
    for t in schemas.GOLD_TABLES:
        a = spark.read.parquet(f"{store.version_path(root, v1)}/{t}")
        b = spark.read.parquet(f"{store.version_path(root, v2)}/{t}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_merge_keeps_keys_and_is_idempotent(spark, odd_dir):
    src = {n: raw.read_source(spark, odd_dir, n) for n in schemas.RAW_SOURCES}
    early = F.coalesce(F.col("order_purchase_timestamp") < F.lit("2018-01-01 00:00:00").cast("timestamp_ntz"), F.lit(False))
    first_ids = src["shop_orders"].filter(early).select("order_id")
    b1 = {"shop_orders": src["shop_orders"].filter(early)}
    b2 = {"shop_orders": src["shop_orders"].filter(~early)}
    for n in ("order_items", "order_payments", "order_reviews"):
        b1[n] = src[n].join(first_ids, "order_id", "left_semi")
        b2[n] = src[n].join(first_ids, "order_id", "left_anti")
    for n in ("customers", "sellers", "products", "geolocation"):
        b1[n] = src[n]
    root = warehouse_jobs.gold_root(spark, odd_dir, "merge_test")
    warehouse_jobs.load_first_batch(spark, root, "b1", b1)
    after_first = {r.order_id: r.order_key for r in warehouse_jobs.read_gold_table(spark, root, "fact_orders").collect()}
    merged = warehouse_jobs.incremental_load(spark, root, [("b1", b1), ("b2", b2)])
    assert warehouse_jobs.committed_batches(spark, root) == ["b1", "b2"]
    # Batch 2 brings no dimension rows, so every dimension keeps one revision.
    assert len(set(warehouse_jobs.dimension_revisions(spark, root).values())) == 1
    rows = {r.order_id: r for r in merged.collect()}
    assert len(rows) == src["shop_orders"].count()
    assert all(rows[o].order_key == k for o, k in after_first.items())
    assert len({r.order_key for r in rows.values()}) == len(rows)
    whole = warehouse_jobs.warehouse.fact_orders(src["shop_orders"], warehouse_jobs.warehouse.dim_customers(src["customers"]))
    cols = [c for c in whole.columns if c not in ("order_key", "customer_key")]
    assert merged.select(cols).exceptAll(whole.select(cols)).count() == 0
    assert merged.filter(F.col("customer_key").isNull()).count() == whole.filter(F.col("customer_key").isNull()).count()
    before = merged.collect()
    assert warehouse_jobs.merge_batch(spark, root, "b2", b2) is None
    again = warehouse_jobs.read_gold_table(spark, root, "fact_orders").collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, again), key=str)
    # Items and payments: every source row lands once across the two batches.
    for table, source in (("fact_order_items", "order_items"), ("fact_payments", "order_payments")):
        assert warehouse_jobs.read_gold_table(spark, root, table).count() == src[source].count()


def test_forecast_matches_brute_force(spark, sample_dir):
    items, orders, products = (raw.read_source(spark, sample_dir, t) for t in ("order_items", "shop_orders", "products"))
    out = {r.product_category_name: r for r in forecast.category_demand_forecast(items, orders, products).collect()}
    history, bounds = forecast.quarterly_category_orders(items, orders, products)
    last = bounds.first().last_complete
    hist = {}
    for r in history.collect():
        hist.setdefault(r.product_category_name, {})[r.q] = r.orders
    for cat, series in hist.items():
        first = min(series)
        if first > last:
            assert cat not in out
            continue
        level = np.mean([series.get(q, 0) for q in range(max(first, last - 1), last + 1)])
        qs = list(range(max(first, last - 3), last + 1))
        slope = np.polyfit(qs, [series.get(q, 0) for q in qs], 1)[0] if len(qs) >= 2 else 0.0
        assert out[cat].forecast_orders == pytest.approx(max(0.0, level + 0.5 * slope), abs=1e-6)
        assert out[cat].last_quarter_orders == series.get(last, 0)


def test_forecast_backtest_is_not_worse_than_repeating_the_last_quarter(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items, orders, products = (raw.read_source(spark, src, t) for t in ("order_items", "shop_orders", "products"))
    row = forecast.category_demand_forecast(items, orders, products).agg(
        F.avg("backtest_abs_error").alias("model"), F.avg("naive_abs_error").alias("naive")).first()
    assert row.model <= row.naive * 1.1


def test_merge_upserts_dimensions_without_renumbering(spark, tmp_path):
    from tests import golden

    g = golden.frames(spark)
    b1 = {name: df for name, df in g.items() if name != "category_translation"}
    b1["customers"] = g["customers"].filter(F.col("customer_id").isin("c1", "c2"))
    b1["shop_orders"] = g["shop_orders"].filter(F.col("order_id").isin("o1", "o2"))
    for name in ("order_items", "order_payments", "order_reviews"):
        b1[name] = g[name].filter(F.col("order_id").isin("o1", "o2"))
    # Batch 2: a new customer and a changed city for c2 (made-up values).
    b2 = {
        "customers": spark.createDataFrame([("c3", "u2", "22790", "rio de janeiro", "RJ"),
                                            ("c2", "u1", "01037", "Campinas", "SP")], schemas.CUSTOMERS),
        "shop_orders": g["shop_orders"].filter(~F.col("order_id").isin("o1", "o2")),
        "order_items": g["order_items"].filter(~F.col("order_id").isin("o1", "o2")),
        "order_payments": g["order_payments"].filter(~F.col("order_id").isin("o1", "o2")),
    }
    root = str(tmp_path / "wh")
    warehouse_jobs.load_first_batch(spark, root, "b1", b1)
    before = {r.customer_id: r.customer_key for r in warehouse_jobs.read_gold_table(spark, root, "dim_customers").collect()}
    warehouse_jobs.merge_batch(spark, root, "b2", b2)
    after = {r.customer_id: r for r in warehouse_jobs.read_gold_table(spark, root, "dim_customers").collect()}
    assert {c: after[c].customer_key for c in before} == before
    assert after["c3"].customer_key == max(before.values()) + 1
    assert after["c2"].customer_city == "campinas"
    orders = {r.order_id: r.customer_key for r in warehouse_jobs.read_gold_table(spark, root, "fact_orders").collect()}
    assert orders["o3"] == after["c3"].customer_key and orders["o4"] is None
    assert sorted(orders) == ["o1", "o2", "o3", "o4", "o5"]
    revs = warehouse_jobs.dimension_revisions(spark, root)
    assert revs["dim_customers"] != revs["dim_sellers"]


def test_merges_keep_late_and_repeated_deliveries(spark, tmp_path):
    """Made-up exports: an order comes again, its customer, product and a second payment come late."""
    import datetime as dt

    day = dt.datetime(2017, 5, 1)

    def order(order_id, customer, delivered=None, status="shipped"):
        return (order_id, customer, status, day, None, None, delivered, None)

    def frames(orders=(), items=(), payments=(), customers=(), products=()):
        rows = {"shop_orders": orders, "order_items": items, "order_payments": payments, "customers": customers, "products": products}
        return {name: spark.createDataFrame(list(r), schemas.RAW_SOURCES[name]) for name, r in rows.items()}

    root = str(tmp_path / "late")
    exports = [
        ("e1", frames([order("o1", "c1"), order("o2", "c2"), order("o3", None)], [("o1", 1, "p1", "s1", None, 5.0, 1.0)],
                      [("o1", 1, "voucher", 1, 2.0)], [("c1", "u1", "01037", "x", "SP")])),
        ("e2", frames([order("o1", "c1", day + dt.timedelta(3), "delivered"), order("o4", "c2")], [("o1", 2, "p1", "s1", None, 5.0, 1.0)],
                      [("o1", 2, "boleto", 1, 4.0), ("o1", 1, "voucher", 1, 2.0)], [("c2", "u2", "01037", "x", "SP")])),
        ("e3", frames(products=[("p1", "toys", 1, 1, 1, 1, 1, 1, 1)])),
    ]
    warehouse_jobs.incremental_load(spark, root, exports[:1])
    first = {r.order_id: r for r in warehouse_jobs.read_gold_table(spark, root, "fact_orders").collect()}
    assert first["o1"].customer_key and first["o2"].customer_key is None
    earlier = warehouse_jobs.read_gold_table(spark, root, "fact_orders")
    warehouse_jobs.incremental_load(spark, root, exports)
    assert earlier.count() == 3  # what was read before the merges stays readable
    assert warehouse_jobs.committed_batches(spark, root) == ["e1", "e2", "e3"]
    rows = warehouse_jobs.read_gold_table(spark, root, "fact_orders").collect()
    orders = {r.order_id: r for r in rows}
    customers = {r.customer_id: r.customer_key for r in warehouse_jobs.read_gold_table(spark, root, "dim_customers").collect()}
    assert len(rows) == 4 and {o: orders[o].order_key for o in first} == {o: r.order_key for o, r in first.items()}
    assert orders["o1"].order_status == "delivered" and orders["o1"].actual_delivery_time_days == 3
    assert {o: r.customer_key for o, r in orders.items()} == {"o1": customers["c1"], "o2": customers["c2"], "o3": None, "o4": customers["c2"]}
    assert warehouse_jobs.read_gold_table(spark, root, "fact_payments").count() == 3
    items = warehouse_jobs.read_gold_table(spark, root, "fact_order_items").collect()
    assert len(items) == 2 and all(r.product_key == 1 and r.seller_key is None for r in items)
