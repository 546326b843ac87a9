"""Connected components, canonical city names and estimates against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emporia.functions import text
from emporia.operators import estimates, geo
from emporia.operators.components import connected_components
from emporia.sources import raw


def test_connected_components_long_chain(spark):
    # A chain of 300 nodes plus a separate triangle: the labels must be each component's minimum.
    names = [f"n{i:04d}" for i in range(300)]
    edges = [(names[i], names[i + 1]) for i in range(299)] + [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[n] == "n0000" for n in names)
    assert {got["x1"], got["x2"], got["x3"]} == {"x1"}


def _union_find_canonical(rows, normalize):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_zip = defaultdict(list)
    weight = Counter()
    for z, city, state in rows:
        if z is None or city is None or state is None:
            continue
        name = (state, normalize(city))
        by_zip[(state, z)].append(name)
        weight[name] += 1
        find(name)
    for names in by_zip.values():
        for n in names[1:]:
            parent[find(n)] = find(names[0])
    comps = defaultdict(list)
    for n in weight:
        comps[find(n)].append(n)
    best = {}
    for members in comps.values():
        top = min(members, key=lambda n: (-weight[n], n[1].encode()))
        for n in members:
            best[n] = top[1]
    return {(s, c): best[(s, normalize(c))] for z, c, s in rows if z and c and s}


def test_city_canonicalization_matches_union_find(spark, odd_dir):
    g = raw.read_source(spark, odd_dir, "geolocation")
    norm = {r.c: r.n for r in g.select(F.col("geolocation_city").alias("c"),
                                        text.normalize_city("geolocation_city").alias("n")).distinct().collect()}
    rows = [(r.geolocation_zip_code_prefix, r.geolocation_city, r.geolocation_state) for r in g.collect()]
    want = _union_find_canonical(rows, lambda c: norm[c])
    got = {(r.geolocation_state, r.geolocation_city): r.canonical_city
           for r in geo.city_name_canonicalization(g).collect()}
    assert got == want


def test_distinct_persons_estimate_within_bound(spark, sample_dir):
    o, c = (raw.read_source(spark, sample_dir, t) for t in ("shop_orders", "customers"))
    approx = {r.purchase_month: r.approx_persons for r in estimates.approx_distinct_customers_by_month(o, c).collect()}
    exact = {r.m: r.n for r in o.filter(F.col("order_purchase_timestamp").isNotNull()).join(c, "customer_id")
             .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.03 * n


def test_delivery_quantiles_within_rank_bound(spark, odd_dir):
    o, c = (raw.read_source(spark, odd_dir, t) for t in ("shop_orders", "customers"))
    res = estimates.approx_delivery_time_quantiles(o, c).collect()
    days = defaultdict(list)
    for r in o.join(c, "customer_id", "left").select(
            "customer_state", F.datediff(F.to_date("order_delivered_customer_date"),
                                         F.to_date("order_purchase_timestamp")).alias("d")).collect():
        if r.d is not None:
            days[r.customer_state].append(r.d)
    for r in res:
        values = sorted(days[r.customer_state])
        n = len(values)
        assert r.delivered_orders == n
        slack = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            k = math.ceil(p * n)
            allowed = set(values[max(0, k - 1 - slack): k + slack])
            assert got in allowed


def test_top_cities_estimate_is_exact(spark, odd_dir):
    o, c = (raw.read_source(spark, odd_dir, t) for t in ("shop_orders", "customers"))
    res = estimates.approx_top_cities(o, c).collect()
    exact = Counter(r.city for r in o.join(c, "customer_id").select(
        F.lower(F.trim("customer_city")).alias("city")).collect())
    assert len(res) == min(10, len(exact))
    for r in res:
        assert r.approx_orders == exact[r.customer_city]
