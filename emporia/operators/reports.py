"""Dashboard reports over the marketplace tables.

Money rules shared by every report:

* an order's revenue is the sum of its payment values, each rounded half up
  to cents first; NULL values are ignored, repeated rows count each time and
  an order without payments has revenue 0;
* item money (price, freight) is rounded to cents per row before summing.

Payments and items are both many-per-order, so revenue is always reduced to
one row per order *before* it meets orders or items: joining the two raw
tables would multiply money.  The per-order reduction is a partial aggregate
that runs map-side, so even an order holding a large share of all payments
reaches the shuffle as one row per input partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import dates, money, text
from emporia.operators.cleaning import staged_category
from emporia.operators.joins import join_lookup

REVENUE = "decimal(22,2)"
ITEM_TOTAL = "decimal(20,2)"


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates beside the rows of the first frame, or side by side."""
    tagged = [f.withColumn("__one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "__one"), tagged).drop("__one")


def order_revenue(payments: DataFrame) -> DataFrame:
    """order_id -> revenue, one row per order that has payment rows."""
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum(money.cents("payment_value", money.PAYMENT_PRECISION)), F.lit(0)).cast(REVENUE).alias("revenue"))


def orders_with_revenue(orders: DataFrame, payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order rows (selected columns) with their revenue; 0 when unpaid.

    Payments of order ids absent from ``orders`` drop out here.
    """
    cols = columns or orders.columns
    base = orders.select(*dict.fromkeys(["order_id", *cols]))
    return (base.join(order_revenue(payments), "order_id", "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE)).cast(REVENUE)))


def _kpis(orders_rev: DataFrame, customers: DataFrame) -> DataFrame:
    totals = orders_rev.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )
    persons = (customers.join(orders_rev.select("customer_id"), "customer_id", "left_semi")
               .agg(F.count_distinct("customer_unique_id").cast("bigint").alias("customers")))
    return _one_row_join(totals, persons).select(
        "total_revenue", "customers", "orders",
        money.ratio(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"))


def overview_kpis(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue, distinct buying persons, order count and average order value."""
    return _kpis(orders_with_revenue(orders, payments, ["customer_id"]), customers)


def _period_columns(orders_rev: DataFrame, start, end) -> DataFrame:
    ts = "order_purchase_timestamp"
    return orders_rev.withColumns({
        "year": dates.calendar_part(ts, "year", start, end),
        "quarter": dates.calendar_part(ts, "quarter", start, end),
        "month": dates.calendar_part(ts, "month", start, end),
    })


def orders_revenue_by_quarter(orders: DataFrame, payments: DataFrame, by_year: bool = True,
                              start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Order count and revenue per purchase (year, quarter); quarters pooled when by_year is false."""
    rev = _period_columns(orders_with_revenue(orders, payments, ["order_purchase_timestamp"]), start, end)
    year = F.col("year") if by_year else F.lit(None).cast("int")
    return rev.groupBy(year.alias("year"), "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


def revenue_over_time(orders: DataFrame, payments: DataFrame,
                      start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Revenue and orders at month, quarter, year and total level.

    Orders are first summed per (year, quarter, month); the rollup then runs
    over that small monthly table, since counts and sums add up across
    levels.  ``grouping_id`` tells a subtotal apart from a NULL period.
    """
    rev = _period_columns(orders_with_revenue(orders, payments, ["order_purchase_timestamp"]), start, end)
    monthly = rev.groupBy("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    rolled = monthly.rollup("year", "quarter", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.grouping_id().alias("__gid"),
    )
    level = (F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "quarter")
             .when(F.col("__gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "orders", "revenue")


def payment_type_distribution(payments: DataFrame) -> DataFrame:
    """Orders, payment rows and value per payment type, each with its share.

    Types are free text, so their number is not bounded; the totals for the
    shares come from a one-row aggregate of the per-type rows rather than a
    window that would gather every type into one task.
    """
    per_type = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum(money.cents("payment_value", money.PAYMENT_PRECISION)), F.lit(0)).cast(REVENUE).alias("value"),
    )
    totals = per_type.agg(F.sum("orders").alias("__orders"), F.sum("payments").alias("__payments"),
                          F.sum("value").alias("__value"))
    return _one_row_join(per_type, totals).select(
        "payment_type", "orders", "payments", "value",
        money.ratio(F.col("orders"), F.col("__orders")).alias("order_share"),
        money.ratio(F.col("payments"), F.col("__payments")).alias("payment_share"),
        money.ratio(F.col("value"), F.col("__value")).alias("value_share"),
    )


def _order_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", text.standardize_city("customer_city").alias("customer_city"))
    return orders.join(cust, "customer_id", "left")


def top_cities(orders: DataFrame, payments: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The n customer cities with the most revenue, with share and cumulative share."""
    rev = orders_with_revenue(orders, payments, ["customer_id"])
    per_city = _order_city(rev, customers).groupBy("customer_city").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    # Every order lands in exactly one city group (NULL included), so the
    # total is the sum of the per-city rows; the per-city shuffle is reused.
    total = per_city.agg(F.sum("revenue").alias("__total"))
    # Top-n is a distributed take-ordered; the window below sees n rows only.
    top = per_city.orderBy(F.col("revenue").desc(), F.col("customer_city").asc_nulls_last()).limit(n)
    ranked = _one_row_join(top, total)
    order = Window.orderBy(F.col("revenue").desc(), F.col("customer_city").asc_nulls_last())
    share = money.ratio(F.col("revenue"), F.col("__total"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_city", "revenue",
        share.alias("revenue_share"),
        F.sum(share).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"),
    )


def price_freight_by_quarter(items: DataFrame, orders: DataFrame, by_year: bool = True,
                             start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Item price and freight totals per purchase quarter of the item's order."""
    ts = "order_purchase_timestamp"
    periods = orders.select(
        "order_id",
        dates.calendar_part(ts, "year", start, end).alias("year"),
        dates.calendar_part(ts, "quarter", start, end).alias("quarter"),
    )
    joined = items.select("order_id", "price", "freight_value").join(periods, "order_id", "left")
    year = F.col("year") if by_year else F.lit(None).cast("int")
    return joined.groupBy(year.alias("year"), "quarter").agg(
        F.coalesce(F.sum(money.cents("price")), F.lit(0)).cast(ITEM_TOTAL).alias("total_price"),
        F.coalesce(F.sum(money.cents("freight_value")), F.lit(0)).cast(ITEM_TOTAL).alias("total_freight"),
    )


def product_kpis(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Units sold, total price, and distinct known products, categories and sellers."""
    totals = items.agg(
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.sum(money.cents("price")).cast(ITEM_TOTAL).alias("total_price"),
    )
    sold = items.select("product_id").distinct()
    known = products.select("product_id", staged_category().alias("category")).join(sold, "product_id", "left_semi")
    prod = known.agg(F.count_distinct("product_id").cast("bigint").alias("products"),
                     F.count_distinct("category").cast("bigint").alias("categories"))
    sell = (sellers.select("seller_id").join(items.select("seller_id").distinct(), "seller_id", "left_semi")
            .agg(F.count_distinct("seller_id").cast("bigint").alias("sellers")))
    return _one_row_join(totals, prod, sell).select("units", "total_price", "products", "categories", "sellers")


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with their product's staged category; NULL when the product is unknown.

    Products have one row per id, so this left join never multiplies items.
    Spark broadcasts the product side when its measured size allows; beyond
    that, a product holding a large share of the items is split by AQE's
    skew-join handling.  ``operators.joins.lookup_join`` salts explicitly
    where a plan must not depend on AQE.
    """
    cats = products.select("product_id", staged_category().alias("product_category_name"))
    return items.join(cats, "product_id", "left")


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue, units and distinct orders per category (NULL for unknown products)."""
    return items_with_category(items, products).groupBy("product_category_name").agg(
        F.coalesce(F.sum(money.cents("price")), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def price_tier(price: Column, bounds=(50, 150), labels=("Low", "Mid", "High")) -> Column:
    """Label of the band holding ``price``: below bounds[0], up to bounds[1], then above."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = price < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(price.isNotNull(), labels[-1])


def revenue_by_price_tier(items: DataFrame, bounds=(50, 150), labels=("Low", "Mid", "High")) -> DataFrame:
    """Revenue, units and revenue share per price band of the rounded item price.

    The share window runs over the per-tier rows, at most one per label plus
    the NULL tier, so it stays small whatever the data size.
    """
    priced = items.select(money.cents("price").alias("p"))
    tiers = priced.groupBy(price_tier(F.col("p"), bounds, labels).alias("price_tier")).agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
    )
    return tiers.select("price_tier", "revenue", "units",
                        money.ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("revenue_share"))


def top_bottom_categories(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n most and n least ordered categories by item rows, ties by name."""
    per_cat = (items_with_category(items, products).filter(F.col("product_category_name").isNotNull())
               .groupBy("product_category_name").agg(
                   F.count(F.lit(1)).cast("bigint").alias("item_rows"),
                   F.count_distinct("order_id").cast("bigint").alias("orders")))
    top = per_cat.orderBy(F.col("item_rows").desc(), "product_category_name").limit(n)
    bottom = per_cat.orderBy(F.col("item_rows").asc(), "product_category_name").limit(n)
    w_top = Window.orderBy(F.col("item_rows").desc(), "product_category_name")
    w_bottom = Window.orderBy(F.col("item_rows").asc(), "product_category_name")
    cols = ["product_category_name", "item_rows", "orders"]
    return top.select(F.lit("top").alias("ranking"), F.row_number().over(w_top).cast("int").alias("rank"), *cols).unionByName(
        bottom.select(F.lit("bottom").alias("ranking"), F.row_number().over(w_bottom).cast("int").alias("rank"), *cols))


def sliced_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                  years=(), categories=(), states=(), statuses=()) -> DataFrame:
    """Orders kept by the dashboard slicers; an empty slicer keeps everything.

    Year, state and status filter the order rows; the category slicer keeps
    orders with at least one item in a chosen category, carried over with a
    semi join so that an order with several matching items is kept once.
    """
    kept = orders
    if years:
        kept = kept.filter(F.year("order_purchase_timestamp").isin(*[int(y) for y in years]))
    if statuses:
        kept = kept.filter(F.col("order_status").isin(*statuses))
    if states:
        chosen = customers.filter(F.col("customer_state").isin(*states)).select("customer_id")
        kept = kept.join(chosen, "customer_id", "left_semi")
    if categories:
        cats = products.filter(staged_category().isin(*categories)).select("product_id")
        matching = items.select("order_id", "product_id").join(cats, "product_id", "left_semi").select("order_id")
        kept = kept.join(matching, "order_id", "left_semi")
    return kept


def sliced_overview_kpis(orders: DataFrame, payments: DataFrame, customers: DataFrame, items: DataFrame,
                         products: DataFrame, years=(), categories=(), states=(), statuses=()) -> DataFrame:
    kept = sliced_orders(orders, customers, items, products, years, categories, states, statuses)
    return overview_kpis(kept, payments, customers)


def delivery_performance(orders: DataFrame, customers: DataFrame, by: tuple[str, ...] = ("customer_state",)) -> DataFrame:
    """Delivered orders, mean delivery days, mean delay and late share per group.

    ``by`` names customer columns to group by (default: the state).
    """
    state = customers.select("customer_id", *dict.fromkeys(by))
    delivered = orders.select(
        "customer_id",
        dates.days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
        dates.days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    ).join(state, "customer_id", "left").filter(F.col("delivery_days").isNotNull())
    return delivered.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        money.ratio(F.count_if(F.col("delay") > 0), F.count("delay")).alias("late_share"),
    )


def freight_ratio_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Item price, freight and freight-to-price ratio per customer state."""
    order_state = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left").select("order_id", "customer_state")
    per_state = items.select("order_id", "price", "freight_value").join(order_state, "order_id", "left").groupBy(
        "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum(money.cents("price")).cast(ITEM_TOTAL).alias("total_price"),
        F.sum(money.cents("freight_value")).cast(ITEM_TOTAL).alias("total_freight"),
    )
    return per_state.withColumn("freight_ratio", money.ratio(F.col("total_freight"), F.col("total_price")))


def seller_performance(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue, freight, late orders and mean review score."""
    # One row per order and seller first; what an order adds is then joined and summed per seller.
    shipped = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money.cents("price")).alias("revenue"),
        F.sum(money.cents("freight_value")).alias("freight"))
    late = orders.filter(F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).select(
        "order_id").distinct().withColumn("late", F.lit(1))
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scored"))
    return (shipped.join(late, "order_id", "left").join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(ITEM_TOTAL).alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast(ITEM_TOTAL).alias("freight"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_orders"),
        money.ratio(F.sum("score"), F.sum("scored")).alias("avg_review_score")))


def delay_bucket(delay: Column) -> Column:
    return (F.when(delay.isNull(), "undelivered").when(delay < 0, "early").when(delay == 0, "on_time")
            .when(delay <= 7, "late_1_7").otherwise("late_8_plus"))


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count, mean score and low-score share per delivery-delay bucket."""
    delays = orders.select(
        "order_id",
        dates.days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"))
    joined = reviews.select("order_id", "review_score").join(delays, "order_id")
    score = F.col("review_score")
    return joined.groupBy(delay_bucket(F.col("delay")).alias("delay_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(score).cast("double").alias("avg_score"),
        money.ratio(F.count_if(score <= 2), F.count(score)).alias("low_share"),
    )


def order_payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose paid total differs from item price plus freight by more than ``tolerance``.

    Each side is reduced to one row per order before the full outer join, so
    neither side multiplies the other.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    item_side = items.groupBy("order_id").agg(F.sum(
        F.coalesce(money.cents("price"), zero) + F.coalesce(money.cents("freight_value"), zero)).alias("items_total"))
    paid_side = payments.groupBy("order_id").agg(F.sum(
        F.coalesce(money.cents("payment_value", money.PAYMENT_PRECISION), zero)).alias("paid_total"))
    both = item_side.join(paid_side, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).cast(REVENUE).alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).cast(REVENUE).alias("paid_total"),
    ).withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)"))
    return both.filter(F.abs("difference") > F.lit(tolerance))


def repeat_customers(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Persons with two or more orders: count, first and last purchase, revenue."""
    rev = orders_with_revenue(orders, payments, ["customer_id", "order_purchase_timestamp"])
    persons = customers.select("customer_id", "customer_unique_id")
    per_person = rev.join(persons, "customer_id").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    return per_person.filter(F.col("orders") >= 2)


def item_quantities(items: DataFrame) -> DataFrame:
    """Units per (order, product, seller)."""
    return items.groupBy("order_id", "product_id", "seller_id").agg(F.count(F.lit(1)).cast("bigint").alias("quantity"))


def order_status_flags(orders: DataFrame, statuses=text.ALLOWED_STATUSES) -> DataFrame:
    """One never-NULL boolean per allowed status."""
    norm = text.normalize_status("order_status")
    return orders.select("order_id", *[F.coalesce(norm == F.lit(s), F.lit(False)).alias(f"is_{s}") for s in statuses])


def order_cancellation_by_state(orders: DataFrame, customers: DataFrame,
                                start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Orders and the share canceled or unavailable per customer state and purchase quarter.

    Status is compared lower-cased without trailing spaces; an order without
    a matching customer has state NULL, and a purchase outside the calendar
    (or missing) falls in the NULL quarter.
    """
    status = text.normalize_status("order_status")
    lost = F.coalesce(status.isin("canceled", "unavailable"), F.lit(False))
    per = orders.select(
        "customer_id", lost.alias("lost"),
        dates.calendar_part("order_purchase_timestamp", "year", start, end).alias("year"),
        dates.calendar_part("order_purchase_timestamp", "quarter", start, end).alias("quarter"),
    ).join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return per.groupBy("customer_state", "year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("lost").cast("bigint").alias("canceled_orders"),
        money.ratio(F.count_if("lost"), F.count(F.lit(1))).alias("cancel_share"),
    )


def seller_handoff_lateness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: item rows, rows handed to the carrier after their shipping limit, and the share.

    An item is late when its order's carrier hand-off is strictly after the
    item's shipping limit; items whose order, hand-off or limit is missing
    count as items but never as late.  Orders are one row per id, so the
    join does not multiply items.
    """
    handoff = orders.select("order_id", "order_delivered_carrier_date")
    joined = items.select("seller_id", "order_id", "shipping_limit_date").join(handoff, "order_id", "left")
    late = F.coalesce(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), F.lit(False))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(late).cast("bigint").alias("late_handoffs"),
        money.ratio(F.count_if(late), F.count(F.lit(1))).alias("late_share"),
    )


def late_delivery_by_route(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders and the share delivered after the estimate per (seller state, customer state).

    An order counts once per seller state among its items (an order shipped
    from two states counts on both routes).  Delivered means a delivery time
    is recorded; late means the delivery date is after the estimated date.
    Items without a sellers row, and orders without a customers row, fall in
    the NULL state of that side.
    """
    delivered = orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_id",
        F.coalesce(F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date"),
                   F.lit(False)).alias("late"))
    with_state = delivered.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    shipped = items.select("order_id", "seller_id").distinct()
    routes = (join_lookup(shipped, sellers.select("seller_id", "seller_state"), "seller_id", "left")
              .select("order_id", "seller_state").distinct())
    return routes.join(with_state, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        money.ratio(F.count_if("late"), F.count(F.lit(1))).alias("late_share"),
    )


def delivery_promise_accuracy(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How far deliveries are from the promised date, per customer state and purchase month.

    Counts orders with both a delivery time and an estimate, in whole days:
    ``avg_days_early`` is positive when deliveries come before the estimate,
    and ``avg_days_late`` covers the late orders only (NULL without any).  An
    order without a customers row has state NULL, one without a purchase time
    month NULL.
    """
    early = F.date_diff("order_estimated_delivery_date", F.to_date("order_delivered_customer_date"))
    delivered = orders.select(
        "customer_id", F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("purchase_month"),
        early.alias("days_early")).filter(F.col("days_early").isNotNull())
    late = F.col("days_early") < 0
    return (delivered.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state", "purchase_month").agg(
                F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
                money.ratio(F.sum("days_early"), F.count(F.lit(1))).alias("avg_days_early"),
                F.count_if(late).cast("bigint").alias("late_orders"),
                money.ratio(-F.sum(F.when(late, F.col("days_early"))), F.count_if(late)).alias("avg_days_late")))


def category_freight_share(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Price, freight and freight's share of price plus freight per category and purchase year.

    Categories are staged ('others' for blank; NULL when the product is
    unknown); the year is that of the order's purchase, NULL when the order
    or its purchase time is missing.  Amounts are rounded to cents per row.
    """
    years = orders.select("order_id", F.year("order_purchase_timestamp").cast("int").alias("year"))
    joined = items_with_category(items, products).select(
        "order_id", "product_category_name", "price", "freight_value").join(years, "order_id", "left")
    per = joined.groupBy("product_category_name", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.coalesce(F.sum(money.cents("price")), F.lit(0)).cast(ITEM_TOTAL).alias("total_price"),
        F.coalesce(F.sum(money.cents("freight_value")), F.lit(0)).cast(ITEM_TOTAL).alias("total_freight"),
    )
    return per.withColumn("freight_share", money.ratio(
        F.col("total_freight"), F.col("total_price") + F.col("total_freight")))
