"""Deliveries over time, with the orders that are still under way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import dates

LOST_STATUSES = ("canceled", "unavailable")
#: Column -> share of orders that may still be undelivered.
TYPICAL = {"median_days": 0.5, "p90_days": 0.1}


def _not_lost() -> Column:
    return F.coalesce(~F.col("order_status").isin(*LOST_STATUSES), F.lit(True))


def _with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")


def delivery_times(orders: DataFrame, customers: DataFrame, as_of, shares: dict[str, float] = TYPICAL) -> DataFrame:
    """Typical days from purchase to delivery per customer state, as known on the day ``as_of``.

    Leaving out orders that are still under way would flatter slow states, whose slowest orders are the ones missing.
    An order under way says that it takes longer than the days it has waited, so it counts among those at risk up to
    that day (Kaplan-Meier).  A column of ``shares`` is the first day after which at most that share is undelivered,
    NULL if it is never reached.

    Orders are reduced to counts per state and number of days before anything is put in order.
    """
    today = dates.date_literal(as_of)
    bought, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    done = F.coalesce(delivered <= today, F.lit(False))
    timed = (_with_state(orders.filter(_not_lost() & (bought <= today)).select(
                 "customer_id", done.alias("done"), F.datediff(F.when(done, delivered).otherwise(today), bought).alias("days")), customers)
             .filter("days >= 0"))
    counts = timed.groupBy("customer_state", "days").agg(F.count_if("done").alias("delivered"), F.count(F.lit(1)).alias("orders"))
    longest_first = Window.partitionBy("customer_state").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("customer_state").orderBy("days")
    survival = (counts.withColumn("at_risk", F.sum("orders").over(longest_first))
                .withColumn("left", F.product(1 - F.col("delivered") / F.col("at_risk")).over(shortest_first)))
    return survival.groupBy("customer_state").agg(
        F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered"),
        F.sum(F.col("orders") - F.col("delivered")).alias("waiting"),
        *[F.min(F.when(F.col("left") <= share + 1e-9, F.col("days"))).alias(name) for name, share in shares.items()])


def open_orders(orders: DataFrame, customers: DataFrame, start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Orders under way at the end of each day per customer state, with those in transit and those overdue.

    An order adds one on the day it begins to count and takes one away on the day it is delivered.  These steps are
    summed per state and day, and a running sum over the calendar gives the level, so no order is compared with the days
    it spans.  Orders from before the calendar are carried into its first day.
    """
    delivered = F.to_date("order_delivered_customer_date")
    bought = F.to_date("order_purchase_timestamp")
    begins = {"open_orders": bought,
              "in_transit": F.greatest(bought, F.when(F.col("order_delivered_carrier_date").isNotNull(), F.to_date("order_delivered_carrier_date"))),
              "overdue": F.greatest(bought, F.date_add("order_estimated_delivery_date", 1))}
    present = {"open_orders": F.lit(True), "in_transit": F.col("order_delivered_carrier_date").isNotNull(),
               "overdue": F.col("order_estimated_delivery_date").isNotNull()}
    steps = []
    for name, begin in begins.items():
        counts = present[name] & (delivered.isNull() | (delivered > begin))
        for day, step in ((begin, 1), (delivered, -1)):
            steps.append(F.struct(F.when(counts, day).alias("day"),
                                  *[F.lit(step if n == name else 0).alias(n) for n in begins]))
    moved = (_with_state(orders.filter(_not_lost() & F.col("order_purchase_timestamp").isNotNull())
                         .select("customer_id", F.explode(F.array(*steps)).alias("step")), customers)
             .select("customer_state", F.greatest("step.day", dates.date_literal(start)).alias("date_value"), F.col("step.day").isNull().alias("never"),
                     *[f"step.{name}" for name in begins])
             .groupBy("customer_state", "date_value", "never").agg(*[F.sum(name).alias(name) for name in begins]))
    calendar = F.sequence(dates.date_literal(start), dates.date_literal(end))
    days = moved.select("customer_state").distinct().select("customer_state", F.explode(calendar).alias("date_value"))
    so_far = Window.partitionBy("customer_state").orderBy("date_value")
    every_day = days.select("customer_state", "date_value", *[F.lit(0).alias(name) for name in begins])
    return (moved.filter("NOT never").filter(F.col("date_value") <= dates.date_literal(end)).drop("never").unionByName(every_day)
            .groupBy("date_value", "customer_state").agg(*[F.sum(name).alias(name) for name in begins])
            .select("date_value", "customer_state", *[F.sum(name).over(so_far).alias(name) for name in begins]))
