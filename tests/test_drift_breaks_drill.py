"""Load drift, revenue breaks and drill-through against plain computations."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.operators import breaks, drift
from emporia.plans import jobs
from emporia.sources import raw, schemas, store


def test_drift_equals_exact_distributions(spark, odd_dir):
    orders, items, payments = raw.read_sources(spark, odd_dir, ["shop_orders", "order_items", "order_payments"]).values()
    months = orders.filter("order_purchase_timestamp IS NOT NULL").select("order_id", F.date_format("order_purchase_timestamp", "yyyyMM").alias("m"))
    got = {(r.measure, f"{r.year}{r.month:02}"): r for r in jobs.load_drift_report(spark, odd_dir).collect()}
    seen = 0
    for table, measure in ((items, "price"), (items, "freight_value"), (payments, "payment_value")):
        loads = defaultdict(list)
        for m, value in table.join(months, "order_id").select("m", measure).collect():
            loads[m].append(value)
        earlier = []
        for m in sorted(loads):
            row, values = got[measure, m], sorted(v for v in loads[m] if v is not None)
            assert (row.row_count, row.missing) == (len(loads[m]), len(loads[m]) - len(values))
            if values and earlier:
                gap = max(abs(bisect_right(values, x) / len(values) - bisect_right(earlier, x) / len(earlier)) for x in values + earlier)
                limit = 0.05 + 1.63 * (1 / len(values) + 1 / len(earlier)) ** 0.5
                assert row.drift == pytest.approx(gap, abs=0.01) and (row.shifted == (gap > limit) or abs(gap - limit) < 0.01)
                rank = bisect_right(values, row.median) / len(values)
                assert rank >= 0.49 and bisect_right(values, np.nextafter(row.median, -1e9)) / len(values) <= 0.51
            else:
                assert row.drift is None and not row.shifted
            earlier, seen = sorted(earlier + values), seen + 1
    assert seen == len(got)


def test_planted_shift_is_reported(spark):
    # Made-up prices: the third load costs half as much again.
    rows = [(2020, month, float(i % 100) * (1.5 if month == 3 else 1.0)) for month in range(1, 4) for i in range(2000)]
    loads = {"price": spark.createDataFrame(rows, "year int, month int, price double")}
    assert [r.shifted for r in drift.compare_loads(drift.summarize(loads)).orderBy("month").collect()] == [False, False, True]


def total(series, starts):
    parts = np.split(series, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(series)) * series.var() * len(parts)


def test_stretches_equal_trying_all_splits():
    rng = np.random.default_rng(3)
    for n in (3, 8, 13, 20):
        for _ in range(15):
            series = np.round(rng.normal(size=n) * rng.choice([0, 1, 20]) + np.repeat([0, rng.choice([0, 90])], [n // 2, n - n // 2]), 2)
            splits = [[0, *cuts] for k in range(n // 4 + 1) for cuts in combinations(range(4, n - 3), k) if np.diff([0, *cuts, n]).min() >= 4] or [[0]]
            least = min(total(series, s) for s in splits)
            best = min((s for s in splits if total(series, s) <= least * (1 + 1e-9)), key=lambda s: (len(s), s))
            assert breaks.split_series(series) == best


def test_planted_break_is_found(spark):
    # Made-up sales: one a day at 10, from the 11th week on at 30.
    monday = dt.datetime(2024, 1, 1)
    days = [(f"o{i}", monday + dt.timedelta(days=i, hours=5)) for i in range(-2, 7 * 20 + 3)]
    orders = spark.createDataFrame(days, "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([(o, "p", 10.0 if day < monday + dt.timedelta(weeks=10) else 30.0) for o, day in days], "order_id string, product_id string, price double")
    products = spark.createDataFrame([("p", " ")], "product_id string, product_category_name string")
    got = [tuple(r) for r in breaks.revenue_breaks(items, orders, products).orderBy("stretch").collect()]
    assert got == [("others", 1, dt.date(2024, 1, 1), 10, 70.0, None), ("others", 2, dt.date(2024, 3, 11), 10, 210.0, 2.0)]
    assert breaks.revenue_breaks(items, orders.limit(0), products).count() == 0
