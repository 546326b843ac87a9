"""Revenue per purchase quarter and customer city, kept current as exports arrive.

Each merge takes out what an order counted for before and puts in what it counts for now; the stored totals change by
the sum of these signed rows.  Only orders that an export touches are looked at: those that it delivers or pays, and
those whose customer it brings.  Stored under a root:

    <root>/versions/<version>/orders   orders touched by the merge, as they count from then on
    <root>/versions/<version>/cities   customers that it brought
    <root>/versions/<version>/totals   the report after it
    <root>/_published                  merges in order, with the names of their exports

A merge counts once its marker is written.  One that was stopped leaves nothing behind that is read later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import dates, money, text
from emporia.operators.reports import REVENUE
from emporia.sources import store

CELL = ["purchase_year", "purchase_quarter", "customer_city"]
_ORDER = "order_id string, customer_id string, purchase_year int, purchase_quarter int, arrived boolean, customer_city string, revenue decimal(22,2), merge int"
_CITY = "customer_id string, city string"
_TOTAL = "purchase_year int, purchase_quarter int, customer_city string, orders long, revenue decimal(22,2)"


def _stored(spark: SparkSession, root: str, merges: list[tuple[str, str]], table: str, schema: str) -> DataFrame:
    paths = [f"{store.version_path(root, version)}/{table}" for version, _ in merges]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_export(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame]) -> None:
    """Merge an export of shop_orders, customers and order_payments, unless one of that ``name`` was merged before.

    An order may come again with new values, and its customer and payments may come before or after it.
    """
    merges = store.published(spark, root)
    if name in [note for _, note in merges]:
        return
    version = store.new_version_id()
    folder = store.version_path(root, version)
    store.write_table(tables["customers"].groupBy("customer_id").agg(F.min(text.standardize_city("customer_city")).alias("city")), f"{folder}/cities")

    delivered = tables["shop_orders"].select(
        "order_id", F.struct("customer_id", *[dates.calendar_part("order_purchase_timestamp", part).alias(f"purchase_{part}")
                                              for part in ("year", "quarter")]).alias("new"))
    paid = tables["order_payments"].groupBy("order_id").agg(F.sum(money.cents("payment_value", money.PAYMENT_PRECISION)).alias("paid"))
    known = _stored(spark, root, merges, "orders", _ORDER)
    moved = known.join(spark.read.parquet(f"{folder}/cities"), "customer_id", "left_semi").select("order_id")
    touched = delivered.select("order_id").union(paid.select("order_id")).union(moved).distinct()
    before = (known.join(touched, "order_id", "left_semi").groupBy("order_id")
              .agg(F.max_by(F.struct(*[c for c in known.columns if c != "order_id"]), "merge").alias("old")))
    orders = touched.join(before, "order_id", "left").join(delivered, "order_id", "left").join(paid, "order_id", "left")
    latest = F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.struct("old.customer_id", "old.purchase_year", "old.purchase_quarter"))
    orders = orders.select("order_id", "old", latest.alias("latest"), (F.col("new").isNotNull() | F.coalesce("old.arrived", F.lit(False))).alias("arrived"),
                           (F.coalesce("old.revenue", F.lit(0)) + F.coalesce("paid", F.lit(0))).cast(REVENUE).alias("revenue"))
    wanted = orders.select(F.col("latest.customer_id").alias("customer_id")).distinct()
    cities = (_stored(spark, root, [*merges, (version, name)], "cities", _CITY).join(wanted, "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.min("city").alias("customer_city")))
    orders = orders.withColumn("customer_id", F.col("latest.customer_id")).join(cities, "customer_id", "left")
    store.write_table(orders.select("order_id", "customer_id", "latest.purchase_year", "latest.purchase_quarter", "arrived", "customer_city", "revenue",
                                    F.lit(len(merges)).alias("merge"), "old"), f"{folder}/orders")

    changed = spark.read.parquet(f"{folder}/orders")
    added = changed.filter("arrived").select(*CELL, F.lit(1).alias("orders"), "revenue")
    removed = changed.filter("old.arrived").select(*[f"old.{c}" for c in CELL], F.lit(-1).alias("orders"), (-F.col("old.revenue")).alias("revenue"))
    totals = reduce(DataFrame.union, [_stored(spark, root, merges[-1:], "totals", _TOTAL), added, removed])
    store.write_table(totals.groupBy(*CELL).agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
                      .filter("orders > 0"), f"{folder}/totals")
    store.publish(spark, root, version, name)


def reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The report as it stood after each export, by the export's name."""
    return {name: _stored(spark, root, [(version, name)], "totals", _TOTAL) for version, name in store.published(spark, root)}
