"""Dashboard reports read from the star schema.

These answer the same questions as ``operators.reports`` but start from the
seven gold tables (as the dashboards do), so they can follow a slicer
selection made with ``warehouse.slice_gold``.  Money in gold is already
rounded to cents; calendar attributes come from ``dim_date`` (NULL for a
date outside the calendar); customer attributes from ``dim_customers``.
Revenue is reduced to one row per order before it meets any other fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import money
from emporia.operators.reports import ITEM_TOTAL, REVENUE, _one_row_join, price_tier
from emporia.session import cut_lineage


def _orders(gold: dict[str, DataFrame]) -> DataFrame:
    """fact_orders with purchase year/quarter/month, the customer's attributes and revenue."""
    if "described_orders" in gold:
        return gold["described_orders"]
    calendar = gold["dim_date"].select(F.col("date_key").alias("order_purchase_date_key"), "year", "quarter", "month")
    customers = gold["dim_customers"].select("customer_key", "customer_unique_id", "customer_city", "customer_state")
    revenue = gold["fact_payments"].groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(REVENUE).alias("revenue"))
    # The calendar is bounded by its date range, so it is broadcast.
    return (gold["fact_orders"].join(F.broadcast(calendar), "order_purchase_date_key", "left")
            .join(customers, "customer_key", "left")
            .join(revenue, "order_id", "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REVENUE)))


def overview_kpis(gold: dict[str, DataFrame]) -> DataFrame:
    orders = _orders(gold)
    return orders.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    ).select("total_revenue", "customers", "orders",
             money.ratio(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"))


def orders_revenue_by_quarter(gold: dict[str, DataFrame], by_year: bool = True) -> DataFrame:
    orders = _orders(gold)
    year = F.col("year") if by_year else F.lit(None).cast("int")
    return orders.groupBy(year.alias("year"), "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))


def revenue_over_time(gold: dict[str, DataFrame]) -> DataFrame:
    monthly = _orders(gold).groupBy("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    rolled = monthly.rollup("year", "quarter", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "quarter")
             .when(F.col("__gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "orders", "revenue")


def payment_type_distribution(gold: dict[str, DataFrame]) -> DataFrame:
    per_type = gold["fact_payments"].groupBy("payment_type").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(REVENUE).alias("value"))
    totals = per_type.agg(F.sum("orders").alias("__o"), F.sum("payments").alias("__p"), F.sum("value").alias("__v"))
    return _one_row_join(per_type, totals).select(
        "payment_type", "orders", "payments", "value",
        money.ratio(F.col("orders"), F.col("__o")).alias("order_share"),
        money.ratio(F.col("payments"), F.col("__p")).alias("payment_share"),
        money.ratio(F.col("value"), F.col("__v")).alias("value_share"))


def top_cities(gold: dict[str, DataFrame], n: int = 5) -> DataFrame:
    per_city = _orders(gold).groupBy("customer_city").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    total = per_city.agg(F.sum("revenue").alias("__total"))
    top = per_city.orderBy(F.col("revenue").desc(), F.col("customer_city").asc_nulls_last()).limit(n)
    order = Window.orderBy(F.col("revenue").desc(), F.col("customer_city").asc_nulls_last())
    share = money.ratio(F.col("revenue"), F.col("__total"))
    return _one_row_join(top, total).select(
        F.row_number().over(order).cast("int").alias("rank"), "customer_city", "revenue",
        share.alias("revenue_share"),
        F.sum(share).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"))


def _items(gold: dict[str, DataFrame]) -> DataFrame:
    """fact_order_items with the product's category."""
    if "described_items" in gold:
        return gold["described_items"]
    products = gold["dim_products"].select("product_key", "product_category_name")
    return gold["fact_order_items"].join(products, "product_key", "left")


def price_freight_by_quarter(gold: dict[str, DataFrame], by_year: bool = True) -> DataFrame:
    calendar = gold["dim_date"].select(F.col("date_key").alias("order_purchase_date_key"), "year", "quarter")
    periods = gold["fact_orders"].select("order_id", "order_purchase_date_key").join(
        F.broadcast(calendar), "order_purchase_date_key", "left").select("order_id", "year", "quarter")
    joined = gold["fact_order_items"].select("order_id", "price", "freight_value").join(periods, "order_id", "left")
    year = F.col("year") if by_year else F.lit(None).cast("int")
    return joined.groupBy(year.alias("year"), "quarter").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(ITEM_TOTAL).alias(name)
          for name, c in (("total_price", "price"), ("total_freight", "freight_value"))])


def product_kpis(gold: dict[str, DataFrame]) -> DataFrame:
    items = _items(gold)
    return items.agg(
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(ITEM_TOTAL).alias("total_price"),
        F.count_distinct("product_key").cast("bigint").alias("products"),
        F.count_distinct("product_category_name").cast("bigint").alias("categories"),
        F.count_distinct("seller_key").cast("bigint").alias("sellers"))


def revenue_by_category(gold: dict[str, DataFrame]) -> DataFrame:
    return _items(gold).groupBy("product_category_name").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def revenue_by_price_tier(gold: dict[str, DataFrame], bounds=(50, 150), labels=("Low", "Mid", "High")) -> DataFrame:
    tiers = gold["fact_order_items"].groupBy(price_tier(F.col("price"), bounds, labels).alias("price_tier")).agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("units"))
    # At most one row per label plus the NULL tier.
    return tiers.select("price_tier", "revenue", "units",
                        money.ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("revenue_share"))


def top_bottom_categories(gold: dict[str, DataFrame], n: int = 10) -> DataFrame:
    per_cat = (_items(gold).filter(F.col("product_category_name").isNotNull())
               .groupBy("product_category_name").agg(F.count(F.lit(1)).cast("bigint").alias("item_rows"),
                                                     F.count_distinct("order_id").cast("bigint").alias("orders")))
    cols = ["product_category_name", "item_rows", "orders"]
    top_order = [F.col("item_rows").desc(), F.col("product_category_name")]
    bottom_order = [F.col("item_rows").asc(), F.col("product_category_name")]
    top = per_cat.orderBy(*top_order).limit(n)
    bottom = per_cat.orderBy(*bottom_order).limit(n)
    return top.select(F.lit("top").alias("ranking"), F.row_number().over(Window.orderBy(*top_order)).cast("int").alias("rank"), *cols).unionByName(
        bottom.select(F.lit("bottom").alias("ranking"), F.row_number().over(Window.orderBy(*bottom_order)).cast("int").alias("rank"), *cols))


def delivery_performance(gold: dict[str, DataFrame]) -> DataFrame:
    states = gold["dim_customers"].select("customer_key", "customer_state")
    delivered = gold["fact_orders"].filter(F.col("actual_delivery_time_days").isNotNull()).join(states, "customer_key", "left")
    delay = F.col("delivery_delay_days")
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg("actual_delivery_time_days").cast("double").alias("avg_delivery_days"),
        F.avg(delay).cast("double").alias("avg_delay_days"),
        money.ratio(F.count_if(delay > 0), F.count(delay)).alias("late_share"))


# The visuals of both dashboards, and the columns that tell their rows apart.
VISUALS = {
    overview_kpis: [], orders_revenue_by_quarter: ["year", "quarter"], payment_type_distribution: ["payment_type"],
    top_cities: ["rank"], price_freight_by_quarter: ["year", "quarter"], product_kpis: [],
    revenue_by_category: ["product_category_name"], revenue_by_price_tier: ["price_tier"],
    top_bottom_categories: ["ranking", "rank"],
}


def as_figures(name: str, table: DataFrame, key: list[str], keep: list[str] = ()) -> DataFrame:
    """A report's measures as one row each: report, label, measure, value, with the columns ``keep`` in front."""
    labels = [c for c, kind in table.dtypes if (c in key or kind == "string") and c not in keep]
    measures = [c for c in table.columns if c not in labels and c not in keep]
    label = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in labels]) if labels else F.lit("")
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return table.select(*keep, F.lit(name).alias("report"), label.alias("label"), F.inline(pairs))


def describe_facts(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables, with orders and items joined to their dimensions once for all reports that read them."""
    orders = _orders(gold).select("year", "quarter", "month", "customer_unique_id", "customer_city", "revenue")
    items = _items(gold).select("order_id", "product_key", "seller_key", "product_category_name", "price")
    return {**gold, "described_orders": cut_lineage(orders), "described_items": cut_lineage(items)}


def all_figures(gold: dict[str, DataFrame]) -> DataFrame:
    """Every figure of both dashboards as one row: report, label, measure, value.

    The label joins a row's key and text columns with ``|`` (NULL written as
    NULL, empty if there are none); each other column is a measure.
    """
    gold = describe_facts(gold)
    return reduce(DataFrame.unionByName, [as_figures(report.__name__, report(gold), key) for report, key in VISUALS.items()])


def sales_by_city_and_category(gold: dict[str, DataFrame]) -> DataFrame:
    """Item rows, price and freight per seller city and product category, NULL for unknown sellers and products."""
    sales = gold["fact_order_items"].groupBy("seller_key", "product_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    sellers = gold["dim_sellers"].select("seller_key", "seller_city")
    products = gold["dim_products"].select("product_key", "product_category_name")
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("revenue", "freight")]
    return (sales.join(sellers, "seller_key", "left").join(products, "product_key", "left")
            .groupBy("seller_city", "product_category_name").agg(F.sum("items").alias("items"), *money))
