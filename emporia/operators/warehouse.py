"""Star schema: four dimensions, three facts and the checks that guard them.

Dimensions and facts get dense surrogate keys from ``add_surrogate_key``,
numbered on the source scan before any join so that a re-run task reproduces
the same keys.  Dimension loads fail, before anything is written, on a NULL
or repeated business key or on values that do not fit the warehouse columns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import dates, money, text
from emporia.operators.cleaning import stage_customers, stage_products
from emporia.operators.joins import hot_keys, lookup_join
from emporia.operators.keys import add_surrogate_key
from emporia.session import cut_lineage


class LoadError(ValueError):
    """A warehouse table failed its checks and was not written."""


def zip_to_int(c: str) -> Column:
    """Digits as an integer (leading zeros lost); blank text gives NULL."""
    col = F.col(c)
    return F.when(text.is_blank_spaces(col), F.lit(None)).otherwise(col.cast("int")).cast("int")


def _bad_zip(c: str) -> Column:
    col = F.col(c)
    return ~text.is_blank_spaces(col) & ~text.only_digits(col)


def _too_long(c: str, limit: int) -> Column:
    return F.coalesce(text.length_ignoring_trailing_spaces(c) > limit, F.lit(False))


def dimension_violations(df: DataFrame, business_key: str, rules: dict[str, Column]) -> dict[str, int]:
    """Counts of NULL and repeated business keys plus each named rule, in one job."""
    per_key = df.groupBy(business_key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = per_key.agg(F.count_if(F.col("__n") > 1).alias("repeated_key"))
    counts = df.agg(
        F.count_if(F.col(business_key).isNull()).alias("null_key"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
    )
    row = counts.withColumn("__one", F.lit(1)).join(repeated.withColumn("__one", F.lit(1)), "__one").first()
    return {k: int(v) for k, v in row.asDict().items() if k != "__one"}


def require_clean(table: str, violations: dict[str, int]) -> None:
    bad = {k: v for k, v in violations.items() if v}
    if bad:
        raise LoadError(f"{table} load refused: {bad}")


def _customer_rules() -> dict[str, Column]:
    return {
        "bad_zip": _bad_zip("customer_zip_code_prefix"),
        "long_state": _too_long("customer_state", 2),
        "long_id": _too_long("customer_id", 50) | _too_long("customer_unique_id", 50),
        "long_city": _too_long("customer_city", 255),
    }


def dim_customers(customers: DataFrame, check: bool = True, keyed: bool = True) -> DataFrame:
    """One keyed row per staged customer; ZIP prefix as an integer.

    With ``keyed=False`` the rows come without ``customer_key`` (for merges,
    which assign keys themselves).
    """
    staged = stage_customers(customers)
    if check:
        require_clean("dim_customers", dimension_violations(staged, "customer_id", _customer_rules()))
    rows = staged.select(
        "customer_id", "customer_unique_id",
        zip_to_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state",
    )
    return add_surrogate_key(rows, "customer_key") if keyed else rows


def _seller_rules() -> dict[str, Column]:
    return {
        "bad_zip": _bad_zip("seller_zip_code_prefix"),
        "long_state": _too_long("seller_state", 2),
        "long_id": _too_long("seller_id", 50),
        "long_city": _too_long("seller_city", 255),
    }


def dim_sellers(sellers: DataFrame, check: bool = True, keyed: bool = True) -> DataFrame:
    """One keyed row per staged seller; ZIP prefix as an integer."""
    if check:
        require_clean("dim_sellers", dimension_violations(sellers, "seller_id", _seller_rules()))
    rows = sellers.select(
        "seller_id", zip_to_int("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city", "seller_state",
    )
    return add_surrogate_key(rows, "seller_key") if keyed else rows


def _product_rules() -> dict[str, Column]:
    return {
        "long_id": _too_long("product_id", 50),
        "long_category": _too_long("product_category_name", 255),
    }


def dim_products(products: DataFrame, check: bool = True, staged: bool = False, keyed: bool = True) -> DataFrame:
    """Keyed products with category, weight and three sizes as decimal(10,2)."""
    prepared = products if staged else stage_products(products)
    if check:
        require_clean("dim_products", dimension_violations(prepared, "product_id", _product_rules()))
    rows = prepared.select(
        "product_id", "product_category_name",
        *[money.as_decimal(c, 10).alias(c) for c in
          ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
    )
    return add_surrogate_key(rows, "product_key") if keyed else rows


def dim_date(spark: SparkSession, start: dt.date = dates.CALENDAR_START, end: dt.date = dates.CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included, keyed by yyyyMMdd."""
    days = (end - start).days + 1
    d = F.date_add(dates.date_literal(start), F.col("id").cast("int"))
    return spark.range(days, numPartitions=1).select(d.alias("date_value")).select(
        (F.year("date_value") * 10000 + F.month("date_value") * 100 + F.dayofmonth("date_value")).cast("int").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
        F.quarter("date_value").alias("quarter"),
        dates.week_of_year("date_value").alias("week_of_year"),
        F.dayofweek("date_value").alias("weekday"),
    )


def add_fiscal_periods(calendar: DataFrame, first_month: int = 1) -> DataFrame:
    """Fiscal year, quarter and month for a calendar whose fiscal year starts in ``first_month``.

    The fiscal year is named after the calendar year in which it ends, so
    with ``first_month=7`` the day 2017-07-01 is in fiscal year 2018, quarter 1.
    """
    if not 1 <= first_month <= 12:
        raise ValueError("first_month must be 1..12")
    shifted = F.add_months("date_value", 13 - first_month) if first_month != 1 else F.col("date_value")
    return calendar.withColumns({
        "fiscal_year": F.year(shifted).cast("int"),
        "fiscal_quarter": F.quarter(shifted).cast("int"),
        "fiscal_month": F.month(shifted).cast("int"),
    })


def fiscal_calendar(spark: SparkSession, orders: DataFrame, items: DataFrame, first_month: int = 4,
                    start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """The calendar with fiscal periods, and per day the orders and items that name it in each date role."""
    roles = {"purchased": "purchase_date_key", "approved": "approved_date_key", "handed_over": "carrier_date_key",
             "delivered": "delivered_date_key", "promised": "estimated_delivery_date_key"}
    keys = order_date_keys(orders, start, end)
    named = keys.select(F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("date_key"))
                                           for role, c in roles.items()])))
    shipping = items.select(F.lit("shipping_due").alias("role"), dates.date_key("shipping_limit_date", start, end).alias("date_key"))
    counts = named.union(shipping).groupBy("date_key").agg(
        *[F.count_if(F.col("role") == role).alias(role) for role in (*roles, "shipping_due")])
    calendar = add_fiscal_periods(dim_date(spark, start, end), first_month)
    return calendar.join(counts, "date_key", "left").select(
        *calendar.columns, *[F.coalesce(F.col(role), F.lit(0)).cast("bigint").alias(role) for role in (*roles, "shipping_due")])


ORDER_DATE_COLUMNS: dict[str, str] = {
    "order_purchase_date_key": "order_purchase_timestamp",
    "order_approved_date_key": "order_approved_at",
    "order_carrier_date_key": "order_delivered_carrier_date",
    "order_delivered_date_key": "order_delivered_customer_date",
    "order_estimated_delivery_date_key": "order_estimated_delivery_date",
}


def delivery_metrics() -> dict[str, Column]:
    """Delay against the estimate and total delivery time, in calendar days."""
    return {
        "delivery_delay_days": dates.days_between("order_delivered_customer_date", "order_estimated_delivery_date").cast("int"),
        "actual_delivery_time_days": dates.days_between("order_delivered_customer_date", "order_purchase_timestamp").cast("int"),
    }


def order_date_keys(orders: DataFrame, start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    names = {
        "purchase_date_key": "order_purchase_timestamp",
        "approved_date_key": "order_approved_at",
        "carrier_date_key": "order_delivered_carrier_date",
        "delivered_date_key": "order_delivered_customer_date",
        "estimated_delivery_date_key": "order_estimated_delivery_date",
    }
    return orders.select("order_id", *[dates.date_key(src, start, end).alias(k) for k, src in names.items()])


def order_delivery_metrics(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *[c.alias(n) for n, c in delivery_metrics().items()])


def _with_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows that bring their surrogate key keep it; a merge assigns keys before it builds facts."""
    return rows if key in rows.columns else add_surrogate_key(rows, key)


def fact_orders(orders: DataFrame, dim_cust: DataFrame, start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Every order with its customer key, five date keys and two delivery measures.

    The order key is assigned on the order scan; the customer dimension is as
    large as the orders, so the customer lookup is an ordinary shuffle join
    that AQE may turn into a broadcast when the dimension turns out small.
    """
    keyed = _with_key(orders, "order_key")
    projected = keyed.select(
        "order_key", "order_id", "customer_id", "order_status",
        *[dates.date_key(src, start, end).alias(k) for k, src in ORDER_DATE_COLUMNS.items()],
        *[c.alias(n) for n, c in delivery_metrics().items()],
    )
    customers = dim_cust.select("customer_id", "customer_key")
    return projected.join(customers, "customer_id", "left").select(
        "order_key", "order_id", "customer_key", "order_status", *ORDER_DATE_COLUMNS,
        "delivery_delay_days", "actual_delivery_time_days",
    )


def fact_order_items(items: DataFrame, dim_prod: DataFrame, dim_sell: DataFrame,
                     start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Every item row with product, seller and shipping-date keys and decimal money.

    One seller or product can hold a large share of the items, so both
    lookups salt their hot keys (see ``lookup_join``); the hot keys are
    counted on the item scan and the salt comes from the item's own key.
    """
    # Both sides of a lookup read these few keys, so the items are counted once for each.
    hot_products = cut_lineage(hot_keys(items, "product_id"))
    hot_sellers = cut_lineage(hot_keys(items, "seller_id"))
    keyed = _with_key(items, "order_item_key")
    projected = keyed.select(
        "order_item_key", "order_id", "order_item_id", "product_id", "seller_id",
        dates.date_key("shipping_limit_date", start, end).alias("shipping_limit_date_key"),
        money.cents("price", money.ITEM_PRECISION).alias("price"),
        money.cents("freight_value", money.ITEM_PRECISION).alias("freight_value"),
    )
    with_product = lookup_join(projected, dim_prod.select("product_id", "product_key"), "product_id",
                               hot=hot_products, row_id="order_item_key")
    with_seller = lookup_join(with_product, dim_sell.select("seller_id", "seller_key"), "seller_id",
                              hot=hot_sellers, row_id="order_item_key")
    return with_seller.select("order_item_key", "order_id", "order_item_id", "product_key", "seller_key",
                              "shipping_limit_date_key", "price", "freight_value")


def fact_payments(payments: DataFrame) -> DataFrame:
    """Every payment row with its value as decimal(12,2); no join."""
    keyed = _with_key(payments, "payment_key")
    return keyed.select(
        "payment_key", "order_id", "payment_sequential", "payment_type", "payment_installments",
        money.cents("payment_value", money.PAYMENT_PRECISION).alias("payment_value"),
    )


# Constraint specification of the warehouse: primary keys, required columns
# and maximum text lengths (lengths ignore trailing spaces).
PRIMARY_KEYS = {
    "dim_customers": "customer_key", "dim_sellers": "seller_key", "dim_products": "product_key",
    "dim_date": "date_key", "fact_orders": "order_key", "fact_order_items": "order_item_key",
    "fact_payments": "payment_key",
}
NOT_NULL = [
    ("dim_customers", "customer_id"), ("dim_sellers", "seller_id"), ("dim_products", "product_id"),
    ("fact_orders", "order_id"), ("fact_order_items", "order_id"), ("fact_order_items", "order_item_id"),
    ("fact_payments", "order_id"),
]
MAX_LENGTH = [
    ("dim_customers", "customer_id", 50), ("dim_customers", "customer_unique_id", 50),
    ("dim_customers", "customer_city", 255), ("dim_customers", "customer_state", 2),
    ("dim_sellers", "seller_id", 50), ("dim_sellers", "seller_city", 255), ("dim_sellers", "seller_state", 2),
    ("dim_products", "product_id", 50), ("dim_products", "product_category_name", 255),
    ("fact_orders", "order_id", 50), ("fact_orders", "order_status", 50),
    ("fact_order_items", "order_id", 50), ("fact_payments", "order_id", 50), ("fact_payments", "payment_type", 50),
]
FOREIGN_KEYS = [
    ("fact_orders", "customer_key", "dim_customers", "customer_key"),
    *[("fact_orders", c, "dim_date", "date_key") for c in ORDER_DATE_COLUMNS],
    ("fact_order_items", "product_key", "dim_products", "product_key"),
    ("fact_order_items", "seller_key", "dim_sellers", "seller_key"),
    ("fact_order_items", "shipping_limit_date_key", "dim_date", "date_key"),
]


def gold_constraint_check(gold: dict[str, DataFrame], primary_keys: dict[str, str] = PRIMARY_KEYS,
                          not_null=NOT_NULL, max_length=MAX_LENGTH) -> DataFrame:
    """Violation counts for primary keys, required columns and text lengths.

    The specification defaults to the warehouse's; any tables can be checked
    by passing ``primary_keys`` (table -> key column), ``not_null`` ((table,
    column) pairs) and ``max_length`` ((table, column, limit) triples).

    One grouped aggregate per table: rows are grouped by the key with the
    rule counts summed per key (partially, map-side), then a second
    aggregate over the per-key rows counts the rows of repeated or NULL keys
    and totals the rules.
    """
    frames = []
    for table, df in gold.items():
        pk = primary_keys[table]
        rules = [(c, "not_null", F.col(c).isNull()) for t, c in not_null if t == table]
        rules += [(c, "max_length", _too_long(c, n)) for t, c, n in max_length if t == table]
        per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("__n"),
                                     *[F.count_if(rule).alias(f"__r{i}") for i, (_, _, rule) in enumerate(rules)])
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(pk).isNull() | (F.col("__n") > 1), F.col("__n"))), F.lit(0)).alias("__pk"),
            *[F.coalesce(F.sum(f"__r{i}"), F.lit(0)).alias(f"__r{i}") for i in range(len(rules))])
        checks = [(pk, "primary_key", "__pk")] + [(c, check, f"__r{i}") for i, (c, check, _) in enumerate(rules)]
        rows = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                     F.col(value).cast("bigint").alias("violations"))
            for column, check, value in checks])
        frames.append(totals.select(F.lit(table).alias("table_name"), F.inline(rows)))
    return reduce(lambda a, b: a.unionByName(b), frames)


def gold_orphan_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """NULL and orphan counts for the nine foreign keys.

    Per fact table, one pass counts the NULLs of every foreign key and checks
    all calendar keys at once: the calendar is bounded by its date range, so
    its distinct keys are broadcast and joined without a shuffle.  Keys into
    the customer, product and seller dimensions, which grow with the data,
    are counted per key first, so an anti join moves one row per key however
    many facts a seller or product has.
    """
    frames = []
    for table in dict.fromkeys(t for t, _, _, _ in FOREIGN_KEYS):
        fks = [(c, dim, key) for t, c, dim, key in FOREIGN_KEYS if t == table]
        fact = gold[table]
        flagged = fact.select(*[c for c, _, _ in fks])
        for i, (column, dim, key) in enumerate(fks):
            if dim == "dim_date":
                days = gold[dim].select(F.col(key).alias(f"__k{i}")).distinct().withColumn(f"__hit{i}", F.lit(True))
                flagged = flagged.join(F.broadcast(days), F.col(column) == F.col(f"__k{i}"), "left").drop(f"__k{i}")
        aggs = []
        for i, (column, dim, _) in enumerate(fks):
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"__n{i}"))
            if dim == "dim_date":
                aggs.append(F.count_if(F.col(column).isNotNull() & F.col(f"__hit{i}").isNull()).alias(f"__o{i}"))
        one = flagged.agg(*aggs)
        for i, (column, dim, key) in enumerate(fks):
            if dim != "dim_date":
                per_key = (fact.select(F.col(column).alias("__fk")).filter(F.col("__fk").isNotNull())
                           .groupBy("__fk").agg(F.count(F.lit(1)).alias("__n")))
                orphans = (per_key.join(gold[dim].select(F.col(key).alias("__pk")), F.col("__fk") == F.col("__pk"), "left_anti")
                           .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias(f"__o{i}")))
                one = one.withColumn("__one", F.lit(1)).join(orphans.withColumn("__one", F.lit(1)), "__one").drop("__one")
        rows = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("null_count"),
                     F.col(f"__o{i}").cast("bigint").alias("orphan_count"))
            for i, (column, _, _) in enumerate(fks)])
        frames.append(one.select(F.lit(table).alias("table_name"), F.inline(rows)))
    return reduce(lambda a, b: a.unionByName(b), frames)


def build_gold(spark: SparkSession, staged: dict[str, DataFrame], start=dates.CALENDAR_START,
               end=dates.CALENDAR_END, check: bool = True) -> dict[str, DataFrame]:
    """The seven warehouse tables, lazily, from staged sources.

    Products are expected staged (blank categories filled); customers are
    staged inside ``dim_customers`` (trimming and lower-casing are idempotent).
    """
    dc = dim_customers(staged["customers"], check=check)
    ds = dim_sellers(staged["sellers"], check=check)
    dp = dim_products(staged["products"], check=check)
    dd = dim_date(spark, start, end)
    return {
        "dim_customers": dc,
        "dim_sellers": ds,
        "dim_products": dp,
        "dim_date": dd,
        "fact_orders": fact_orders(staged["shop_orders"], dc, start, end),
        "fact_order_items": fact_order_items(staged["order_items"], dp, ds, start, end),
        "fact_payments": fact_payments(staged["order_payments"]),
    }


def slice_gold(gold: dict[str, DataFrame], years=(), categories=(), states=(), statuses=(),
               whole_orders: bool = True) -> dict[str, DataFrame]:
    """The warehouse restricted to the dashboard slicers; an empty slicer keeps all.

    Year (of purchase), customer state and status select orders; the
    category slicer keeps orders with at least one item of a chosen
    category.  The kept order ids then restrict items and payments through
    semi joins, so every report on the sliced tables agrees on one set of
    orders.  Items of kept orders are kept whole, as payments carry no item
    link, unless ``whole_orders`` is False, which leaves items of the chosen
    categories only; dimensions are unchanged.
    """
    orders = gold["fact_orders"]
    if years:
        keys = gold["dim_date"].filter(F.col("year").isin(*[int(y) for y in years])).select(
            F.col("date_key").alias("order_purchase_date_key"))
        orders = orders.join(keys, "order_purchase_date_key", "left_semi")
    if statuses:
        orders = orders.filter(F.col("order_status").isin(*statuses))
    if states:
        chosen = gold["dim_customers"].filter(F.col("customer_state").isin(*states)).select("customer_key")
        orders = orders.join(chosen, "customer_key", "left_semi")
    if categories:
        prods = gold["dim_products"].filter(F.col("product_category_name").isin(*categories)).select("product_key")
        with_cat = gold["fact_order_items"].join(prods, "product_key", "left_semi").select("order_id")
        orders = orders.join(with_cat, "order_id", "left_semi")
    orders = cut_lineage(orders)  # three tables follow from them, so they are looked up once
    kept = orders.select("order_id")
    sliced = dict(gold)
    sliced["fact_orders"] = orders
    items = gold["fact_order_items"]
    if categories and not whole_orders:
        items = items.join(prods, "product_key", "left_semi")
    sliced["fact_order_items"] = items.join(kept, "order_id", "left_semi")
    sliced["fact_payments"] = gold["fact_payments"].join(kept, "order_id", "left_semi")
    return sliced
