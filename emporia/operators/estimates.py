"""Estimates with stated error bounds: distinct persons, delivery-time quantiles, top cities.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which combine per partition and never hold a group's raw
values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import dates, text


def approx_distinct_customers_by_month(orders: DataFrame, customers: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Exact order count and estimated distinct persons per purchase month.

    HyperLogLog++ with relative standard deviation ``rsd``; 0.008 keeps three
    standard deviations under 3%.
    """
    persons = customers.select("customer_id", "customer_unique_id")
    joined = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", dates.month_start("order_purchase_timestamp").alias("purchase_month")).join(persons, "customer_id")
    return joined.groupBy("purchase_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_persons"),
    )


def approx_delivery_time_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` with accuracy A returns a value whose rank is within
    n/A of the exact rank, i.e. within 0.01% of the group at the default.
    """
    states = customers.select("customer_id", "customer_state")
    delivered = orders.select(
        "customer_id",
        dates.days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    ).filter(F.col("delivery_days").isNotNull()).join(states, "customer_id", "left")
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def approx_top_cities(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customer cities with the most orders.

    Cities are few compared with orders, so the per-city counts are an exact
    partial aggregate (map-side combine, then a shuffle of one row per city
    per partition); the result is exact, which is inside any error bound.
    A big city only grows its map-side counters.
    """
    cities = customers.select("customer_id", text.standardize_city("customer_city").alias("customer_city"))
    counts = orders.select("customer_id").join(cities, "customer_id").groupBy("customer_city").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_orders"))
    return counts.orderBy(F.col("approx_orders").desc(), F.col("customer_city").asc_nulls_last()).limit(n)
