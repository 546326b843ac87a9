"""Analytical reports: rankings, heatmaps, growth, percentiles, cohorts, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import dates, money
from emporia.operators.cleaning import staged_category
from emporia.operators.reports import ITEM_TOTAL, REVENUE, orders_with_revenue, price_tier


def top_sellers_per_category(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue sellers of each category, ties by seller_id.

    Items are first reduced to one row per (category, seller); the ranking
    window then runs per category over that small table, whose size is
    bounded by the number of sellers, not by the number of items.
    """
    cats = products.select("product_id", staged_category().alias("product_category_name"))
    per_seller = items.join(cats, "product_id").groupBy("product_category_name", "seller_id").agg(
        F.coalesce(F.sum(money.cents("price")), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
    )
    w = Window.partitionBy("product_category_name").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (per_seller.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("product_category_name", "rank", "seller_id", "revenue", "items"))


def purchase_weekday_hour_heatmap(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and revenue per (weekday 1=Sunday..7, hour 0..23) of purchase."""
    rev = orders_with_revenue(orders, payments, ["order_purchase_timestamp"]).filter(
        F.col("order_purchase_timestamp").isNotNull())
    return rev.groupBy(
        F.dayofweek("order_purchase_timestamp").cast("int").alias("weekday"),
        F.hour("order_purchase_timestamp").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))


def credit_installment_profile(payments: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    """Card payments per installment count: rows, total and mean of rounded values."""
    value = money.cents("payment_value", money.PAYMENT_PRECISION)
    return payments.filter(F.col("payment_type") == payment_type).groupBy("payment_installments").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE).alias("total_value"),
        # The mean of decimals keeps six decimals only.
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("avg_value"),
    )


def category_yoy_growth(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, year, quarter) against the same quarter a year earlier."""
    cats = products.select("product_id", staged_category().alias("product_category_name"))
    periods = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.year("order_purchase_timestamp").alias("year"),
        F.quarter("order_purchase_timestamp").alias("quarter"))
    per_q = (items.select("order_id", "product_id", "price").join(cats, "product_id").join(periods, "order_id")
             .groupBy("product_category_name", "year", "quarter")
             .agg(F.coalesce(F.sum(money.cents("price")), F.lit(0)).cast(ITEM_TOTAL).alias("revenue")))
    prev = per_q.select("product_category_name", (F.col("year") + 1).alias("year"), "quarter",
                        F.col("revenue").alias("prev_revenue"))
    joined = per_q.join(prev, ["product_category_name", "year", "quarter"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select("product_category_name", F.col("year").cast("int"), F.col("quarter").cast("int"),
                         "revenue", F.col("prev_revenue").cast(ITEM_TOTAL), growth.cast("double").alias("growth"))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    The p-th percentile is the smallest v with at least p of the group at or
    below it.  Rows are first reduced to a histogram of (group, value,
    count), a partial aggregate.  Counts are then summed over whole units of
    the value, a short table, and within each unit, so no task has to sort all
    values of a group.  A percentile is the first value whose running count
    reaches ceil(p * n).
    """
    hist = (values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
            .withColumn("__unit", F.floor(value)))
    before = Window.partitionBy(group).orderBy("__unit").rowsBetween(Window.unboundedPreceding, -1)
    units = hist.groupBy(group, "__unit").agg(F.sum("__c").alias("__in")).select(
        group, "__unit", F.coalesce(F.sum("__in").over(before), F.lit(0)).alias("__below"),
        F.sum("__in").over(Window.partitionBy(group)).alias("__n"))
    within = Window.partitionBy(group, "__unit").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.join(units, [group, "__unit"]).select(
        group, value, "__n", (F.col("__below") + F.sum("__c").over(within)).alias("__cum"))
    aggs = [F.min(F.when(F.col("__cum") >= F.ceil(F.lit(p) * F.col("__n")), F.col(value))).alias(name)
            for name, p in percents.items()]
    return cum.groupBy(group).agg(F.max("__n").cast("bigint").alias("__count"), *aggs)


def order_value_percentiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of order revenue per purchase year."""
    rev = orders_with_revenue(orders, payments, ["order_purchase_timestamp"]).filter(
        F.col("order_purchase_timestamp").isNotNull()).select(
        F.year("order_purchase_timestamp").alias("year"), "revenue")
    pct = nearest_rank_percentiles(rev, "year", "revenue", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return pct.select(F.col("year").cast("int"), F.col("__count").alias("orders"),
                      *[F.col(c).cast(REVENUE).alias(c) for c in ("p50", "p90", "p99")])


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per (first-purchase month, months since), with cohort size."""
    persons = customers.select("customer_id", "customer_unique_id")
    activity = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
                .select("customer_id", dates.month_start("order_purchase_timestamp").alias("month"))
                .join(persons, "customer_id")
                .select("customer_unique_id", "month").distinct())
    cohorts = activity.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    months_since = (F.floor(F.months_between("month", "cohort_month"))).cast("int")
    active = (activity.join(cohorts, "customer_unique_id")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("active_persons")))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_persons", "cohort_size")


def daily_revenue_running_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and revenue per purchase day with the running revenue total of its year.

    The running sum is a window per calendar year over daily rows, so each
    window partition holds at most 366 rows.
    """
    rev = orders_with_revenue(orders, payments, ["order_purchase_timestamp"]).filter(
        F.col("order_purchase_timestamp").isNotNull())
    daily = rev.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    w = Window.partitionBy(F.year("purchase_date")).orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("purchase_date", "orders", "revenue",
                        F.sum("revenue").over(w).cast("decimal(32,2)").alias("running_revenue"))


def also_bought_products(items: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that most orders hold together with it."""
    baskets = items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    others = baskets.withColumnRenamed("product_id", "also_bought_product_id")
    together = (baskets.join(others, "order_id").filter(F.col("product_id") != F.col("also_bought_product_id"))
                .groupBy("product_id", "also_bought_product_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders_together")))
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "also_bought_product_id")
    top = together.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(per_product, "product_id").select(
        "product_id", F.col("rank").cast("int"), "also_bought_product_id", "orders_together",
        money.ratio(F.col("orders_together"), F.col("orders")).alias("order_share"))


def installment_mix_by_value_band(payments: DataFrame, bounds=(50, 150), labels=("Low", "Mid", "High")) -> DataFrame:
    """Card payments per number of installments within bands of order value."""
    value = money.cents("payment_value", money.PAYMENT_PRECISION)
    # An order has few distinct installment counts, so the window sees short groups even if rows repeat.
    cards = payments.groupBy("order_id", "payment_installments").agg(
        F.count_if(F.col("payment_type") == "credit_card").alias("cards"), F.coalesce(F.sum(value), F.lit(0)).alias("value"))
    order_value = F.sum("value").over(Window.partitionBy("order_id"))
    mix = (cards.withColumn("value_band", price_tier(order_value, bounds, labels)).filter("cards > 0")
           .groupBy("value_band", "payment_installments").agg(F.sum("cards").cast("bigint").alias("payments")))
    return mix.withColumn("band_share", money.ratio(F.col("payments"), F.sum("payments").over(Window.partitionBy("value_band"))))


def review_response_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, mean score and share of low scores per category of the reviewed order's items."""
    categories = products.select("product_id", staged_category().alias("product_category_name"))
    # A review counts once per category of its order, however many items the order has there.
    bought = items.select("order_id", "product_id").distinct().join(categories, "product_id", "left") \
        .select("order_id", "product_category_name").distinct()
    score = F.col("review_score")
    return reviews.select("order_id", "review_score").join(bought, "order_id").groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg(score.cast("double")).alias("avg_score"),
        money.ratio(F.count_if(score <= 2), F.count(score)).alias("low_share"))
