"""Slicer cube: exact headline figures for any choice of years, categories, states and statuses, prepared in advance.

Each order falls into one cell: its year, the set of its items' categories, its state and its status.  So orders and revenue
can be added up over any cells.  A person may order in several cells; who did is kept as bitmaps over numbered persons, and
bitmaps are merged before they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import money
from emporia.operators.cleaning import staged_category
from emporia.operators.reports import REVENUE, orders_with_revenue

CELL = ["purchase_year", "categories", "customer_state", "order_status"]
SLICERS = ["purchase_year", "product_category", "customer_state", "order_status"]


def build_cube(orders: DataFrame, payments: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """``cells`` with orders and revenue, and ``persons`` with bitmaps of the persons in each cell."""
    category = products.select("product_id", staged_category().alias("category"))
    categories = (items.select("order_id", "product_id").join(category, "product_id").groupBy("order_id")
                  .agg(F.sort_array(F.collect_set("category")).alias("categories")))
    known = customers.select("customer_id", "customer_state", F.col("customer_unique_id").alias("person"))
    facts = (orders_with_revenue(orders, payments, ["customer_id", "order_status", "order_purchase_timestamp"])
             .join(categories, "order_id", "left").join(known, "customer_id", "left")
             .select(F.year("order_purchase_timestamp").alias("purchase_year"),
                     F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                     "customer_state", "order_status", "revenue", "person"))
    cells = facts.groupBy(*CELL).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    # Persons are numbered in the order of their first cell, which puts most persons of a cell next to each other.
    visits = facts.filter("person IS NOT NULL").select("person", F.struct(*CELL).alias("cell")).groupBy("person").agg(F.collect_set("cell").alias("visited"))
    numbered = (visits.withColumn("home", F.array_min("visited")).repartitionByRange("home", "person").sortWithinPartitions("home")
                .withColumn("number", F.monotonically_increasing_id() + 1).select("number", F.explode("visited").alias("cell")))
    persons = (numbered.groupBy("cell", F.bitmap_bucket_number("number").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("persons")).select("cell.*", "bucket", "persons"))
    return {"cells": cells, "persons": persons}


def _figures(cells: DataFrame, persons: DataFrame, by: list[str]) -> DataFrame:
    totals = cells.groupBy(*by).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
                                    F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    counted = (persons.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("persons")).alias("n"))
               .groupBy(*by).agg(F.sum("n").alias("customers")))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in by] or [F.lit(True)]
    return totals.alias("t").join(counted.alias("c"), same, "left").select(
        *[f"t.{c}" for c in by], "total_revenue", F.coalesce("customers", F.lit(0)).alias("customers"), "orders",
        money.ratio(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"))


def slice_figures(cube: dict[str, DataFrame], years=(), categories=(), states=(), statuses=()) -> DataFrame:
    """One row of headline figures for the chosen values; an empty slicer is open."""
    chosen = F.lit(True)
    for column, values in (("purchase_year", years), ("customer_state", states), ("order_status", statuses)):
        if values:
            chosen &= F.col(column).isin(*values)
    if categories:
        chosen &= F.arrays_overlap("categories", F.array(*[F.lit(c) for c in categories]))
    return _figures(cube["cells"].filter(chosen), cube["persons"].filter(chosen), [])


def all_slices(cube: dict[str, DataFrame]) -> DataFrame:
    """Headline figures for each choice of one value or none per slicer that keeps an order; an open slicer is NULL."""

    def choices(column: str) -> Column:
        return F.array_distinct(F.array(F.lit(None), F.col(column)))

    def spread(frame: DataFrame) -> DataFrame:
        for column in ("purchase_year", "customer_state", "order_status"):
            frame = frame.withColumn(column, F.explode(choices(column)))
        return frame.withColumn("product_category", F.explode(F.array_append("categories", F.lit(None)))).drop("categories")

    return _figures(spread(cube["cells"]), spread(cube["persons"]), SLICERS)
