"""Person-level tables: value scores and address history.

A person is a ``customer_unique_id``; each order names a ``customer_id`` that belongs to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import money, text
from emporia.operators.reports import REVENUE

SCORES = 5


def _score(persons: DataFrame, column: str, worse_first: Column, name: str) -> DataFrame:
    """Per value of ``column``: 1 + floor(5 * w / p), where w of all p persons have a strictly worse value.

    ``worse_first`` grows as values get better.  Values are counted first.  Counts are summed over whole units,
    a short table, and then within each unit, so no task sees all values.
    """
    values = persons.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"order": worse_first, "unit": F.floor(worse_first)})
    units = values.groupBy("unit").agg(F.sum("n").alias("in_unit"))
    before = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = units.select("unit", F.coalesce(F.sum("in_unit").over(before), F.lit(0)).alias("below"),
                         F.sum("in_unit").over(Window.partitionBy()).alias("persons"))
    within = Window.partitionBy("unit").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return values.join(units, "unit").select(column, (F.floor(SCORES * worse / F.col("persons")) + 1).cast("int").alias(name))


def customer_value_scores(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of each person, scored from 1 (worst) to 5 (best)."""
    revenue = payments.groupBy("order_id").agg(F.sum(money.cents("payment_value", money.PAYMENT_PRECISION)).alias("revenue"))
    persons = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
               .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
               .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .join(revenue, "order_id", "left")
               .groupBy("customer_unique_id")
               .agg(F.max("day").alias("day"), F.count(F.lit(1)).cast("bigint").alias("orders"),
                    F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue")))
    latest = persons.agg(F.max("day").alias("latest"))
    persons = persons.join(F.broadcast(latest)).withColumn("recency_days", F.date_diff("latest", "day"))
    scored = persons
    for column, order, name in (("recency_days", -F.col("recency_days"), "recency_score"),
                                ("orders", F.col("orders"), "frequency_score"), ("revenue", F.col("revenue"), "monetary_score")):
        scored = scored.join(_score(persons, column, order, name), column)
    return scored.select("customer_unique_id", "recency_days", "orders", "revenue", "recency_score", "frequency_score",
                         "monetary_score")


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per stretch of a person's orders from the same ZIP prefix, with its period of validity."""
    placed = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
              .join(customers.filter(~text.is_blank_spaces("customer_zip_code_prefix")), "customer_id"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    moved = ~F.col("customer_zip_code_prefix").eqNullSafe(F.lag("customer_zip_code_prefix").over(in_order))
    versions = (placed.withColumn("moved", moved.cast("int"))
                .withColumn("version", F.sum("moved").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
                .groupBy("customer_unique_id", "version")
                .agg(F.max(F.struct("at", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state")).alias("last"),
                     F.min("at").alias("valid_from"), F.count(F.lit(1)).cast("bigint").alias("orders")))
    following = Window.partitionBy("customer_unique_id").orderBy("version")
    return versions.select("customer_unique_id", "version", "last.customer_zip_code_prefix",
                           text.standardize_city(F.col("last.customer_city")).alias("customer_city"), "last.customer_state",
                           "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "orders")
