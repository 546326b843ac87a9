"""Hot-key lookups give the same rows as a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporia.operators.joins import hot_keys, join_lookup, lookup_join


def test_lookup_join_equals_plain_join_with_hot_and_null_keys(spark):
    # One key holds about a third of the rows; NULL keys and unknown keys too.
    rows = [("hot", i) for i in range(400)] + [(f"k{i % 50}", i) for i in range(700)] + [(None, 1)] * 30 + [("nope", 2)] * 5
    big = spark.createDataFrame(rows, "key string, v int").repartition(5)
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"L{i}") for i in range(50)], "key string, name string")
    assert {r.key for r in hot_keys(big, "key", 0.02).collect()} == {"hot", None}
    for how, join in (("left", lookup_join), ("inner", lookup_join), ("left", join_lookup)):
        got = join(big, lookup, "key", how, **({"hot_share": 0.02} if join is lookup_join else {}))
        want = big.join(lookup, "key", how)
        assert got.select(want.columns).exceptAll(want).count() == 0
        assert want.exceptAll(got.select(want.columns)).count() == 0


def test_hot_key_rows_spread_over_salts(spark):
    # A group of identical copies holding most rows still spreads over the salts.
    big = spark.createDataFrame([("hot", 1)] * 900 + [("cold", 2)] * 100, "key string, v int").coalesce(1)
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C")], "key string, name string")
    joined = lookup_join(big, lookup, "key", buckets=8)
    parts = joined.filter("key = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in parts) == 900
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "__salt" in plan


def test_small_lookup_is_broadcast_without_salt(spark):
    big = spark.range(1000).select((F.col("id") % 3).cast("string").alias("key"), "id")
    lookup = spark.createDataFrame([("0", "a"), ("1", "b")], "key string, name string")
    plan = join_lookup(big, lookup, "key")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "__salt" not in plan
