"""Profiling and validation jobs over raw or staged tables.

Each audit is one aggregate per table: every rule is a ``count_if`` inside a
single ``agg``, so a table is scanned once however many rules it has, and the
partial aggregate runs map-side before any data moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions import text
from emporia.functions.dates import as_timestamp

# Key column checked for repeats in each raw table.
DUPLICATE_KEY_COLUMNS: dict[str, str] = {
    "customers": "customer_id",
    "geolocation": "geolocation_zip_code_prefix",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
    "shop_orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}

# Those of them that have a bounded number of values.
FEW_VALUES = {"geolocation_zip_code_prefix"}

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_predicate(field: T.StructField, zero_is_missing: bool = True) -> Column:
    """Missing: NULL; text also when empty or only spaces; numbers also when zero."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text.is_blank_spaces(c)
    if isinstance(field.dataType, NUMERIC) and zero_is_missing:
        return c.isNull() | (c == F.lit(0))
    return c.isNull()


def profile_table(df: DataFrame, table_name: str, zero_is_missing: bool = True) -> DataFrame:
    """One row per column: table_name, column_name, total_rows, missing_count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(missing_predicate(f, zero_is_missing)).alias(f"__m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ])
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.inline(pairs),
        F.col("__total").cast("bigint").alias("total_rows"),
    ).select("table_name", "column_name", "total_rows", F.col("missing_count").cast("bigint"))


def profile_missing(tables: dict[str, DataFrame], zero_is_missing: bool = True) -> DataFrame:
    return _union([profile_table(df, name, zero_is_missing) for name, df in tables.items()])


def table_shapes(tables: dict[str, DataFrame], schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Row count and schema column count per table."""
    frames = []
    for name, df in tables.items():
        width = len((schemas or {}).get(name, df.schema).fields)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.lit(width).cast("int").alias("column_count")))
    return _union(frames)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row (NULL is a value of its own)."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            F.col("duplicate_count").cast("bigint"),
        )
    )


def duplicate_keys_all(tables: dict[str, DataFrame], keys: dict[str, str] = DUPLICATE_KEY_COLUMNS) -> DataFrame:
    return _union([duplicate_keys(tables[t], k, t) for t, k in keys.items() if t in tables])


def distinct_count(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.count_distinct(c).alias("distinct_values"))


def distinct_city_counts(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distinct city spellings before and after each cleaning step.

    Each cleaning is a function of the raw value, so the raw spellings are
    reduced to their distinct set first (a partial aggregate) and each step
    is counted on that small set, one distinct count per stage.
    """
    cust = customers.select(F.col("customer_city").alias("c")).distinct()
    geo = geolocation.select(F.col("geolocation_city").alias("c")).distinct()
    stages = [
        ("customers", "raw", cust, F.col("c")),
        ("customers", "cleaned", cust, text.standardize_city("c")),
        ("geolocation", "raw", geo, F.col("c")),
        ("geolocation", "folded", geo, text.fold_accents("c")),
        ("geolocation", "normalized", geo, text.normalize_city("c")),
    ]
    return _union([
        frame.select(expr.alias("v")).filter(F.col("v").isNotNull()).distinct()
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_cities"))
        .select(F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), "distinct_cities")
        for table, stage, frame, expr in stages
    ])


def non_lowercase_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    c = F.col(column)
    return (
        df.filter(c != F.lower(c))
        .groupBy(c.alias("city")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "city", F.col("row_count").cast("bigint"))
    )


def non_lowercase_cities(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    return non_lowercase_values(customers, "customer_city", "customers").unionByName(
        non_lowercase_values(geolocation, "geolocation_city", "geolocation"))


def value_frequencies(df: DataFrame, column: str, name: str = "number") -> DataFrame:
    """Rows per exact value; the NULL group counts 0.

    Sorted ignoring case and accents, then exactly, so spelling variants sit
    next to each other.  The result has one row per distinct value.
    """
    c = F.col(column)
    counted = df.groupBy(c).agg(F.count(c).alias(name))
    return counted.orderBy(F.collate(c, "UNICODE_CI_AI"), c).select(column, F.col(name).cast("bigint"))


def irregular_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct folded values holding anything but ASCII letters and spaces."""
    folded = text.fold_accents(column)
    return df.select(folded.alias("city")).filter(text.has_irregular("city")).distinct()


def cleaning_preview(df: DataFrame, column: str) -> DataFrame:
    """Folded values with a non-letter, next to their special-character-free form."""
    folded = df.select(text.fold_accents(column).alias("original"))
    return (
        folded.filter(text.has_non_letter("original"))
        .groupBy("original").agg(F.count(F.lit(1)).alias("row_count"))
        .select("original", text.strip_special("original").alias("cleaned"), F.col("row_count").cast("bigint"))
    )


def strip_special_chars(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct raw value with its special-character-free form."""
    return df.select(F.col(column).alias("city")).distinct().select(
        "city", text.strip_special("city").alias("stripped"))


def _number(c: Column, dtype: T.DataType, target: T.DataType) -> Column:
    """Value as ``target``; text that does not parse becomes NULL."""
    if isinstance(dtype, T.StringType):
        return F.trim(c).try_cast(target)
    return c.try_cast(target)


def _integer_invalid(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return c.isNull() | _number(c, df.schema[name].dataType, T.LongType()).isNull()


def _amount_invalid(df: DataFrame, name: str) -> Column:
    """NULL, not a number, or negative."""
    value = _number(F.col(name), df.schema[name].dataType, T.DoubleType())
    return value.isNull() | (value < 0)


def audit_order_items(items: DataFrame) -> DataFrame:
    """One row of three violation counts; accepts typed or text columns."""
    ship = F.col("shipping_limit_date")
    if isinstance(items.schema["shipping_limit_date"].dataType, T.StringType):
        bad_ship = ship.isNotNull() & F.trim(ship).try_cast("timestamp_ntz").isNull()
    else:
        bad_ship = F.lit(False)
    return items.agg(
        F.count_if(bad_ship).cast("bigint").alias("invalid_shipping_limit_date"),
        F.count_if(_amount_invalid(items, "price")).cast("bigint").alias("invalid_price"),
        F.count_if(_amount_invalid(items, "freight_value")).cast("bigint").alias("invalid_freight_value"),
    )


def zero_value_rows(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item rows with zero freight and payment rows with zero value."""
    it = items.filter(F.col("freight_value") == 0).select(
        F.lit("order_items").alias("table_name"), "order_id",
        F.col("order_item_id").cast("int").alias("position"), F.col("freight_value").cast("double").alias("value"))
    pay = payments.filter(F.col("payment_value") == 0).select(
        F.lit("order_payments").alias("table_name"), "order_id",
        F.col("payment_sequential").cast("int").alias("position"), F.col("payment_value").cast("double").alias("value"))
    return it.unionByName(pay)


PAYMENT_RULES = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]


def payment_rule_failures(payments: DataFrame) -> dict[str, Column]:
    """Column name -> predicate that is true when the row fails that rule."""
    return {
        "payment_sequential": _integer_invalid(payments, "payment_sequential"),
        "payment_type": text.is_blank_spaces("payment_type"),
        "payment_installments": _integer_invalid(payments, "payment_installments"),
        "payment_value": _amount_invalid(payments, "payment_value"),
    }


def with_payment_messages(payments: DataFrame) -> DataFrame:
    """Four message columns ('Invalid <column>' or NULL) in front of the input columns."""
    rules = payment_rule_failures(payments)
    messages = [F.when(rules[c], F.lit(f"Invalid {c}")).alias(f"{c}_issue") for c in PAYMENT_RULES]
    return payments.select(*messages, *payments.columns)


def any_payment_failure(payments: DataFrame) -> Column:
    rules = payment_rule_failures(payments)
    return reduce(lambda a, b: a | b, rules.values())


def payment_issues(payments: DataFrame) -> DataFrame:
    """Payment rows failing at least one rule, with one message column per rule."""
    return with_payment_messages(payments.filter(any_payment_failure(payments)))


def _before(later: str, earlier: str) -> Column:
    """True when ``later`` is strictly earlier than ``earlier``; false on NULL."""
    return F.coalesce(as_timestamp(later) < as_timestamp(earlier), F.lit(False))


CHRONOLOGY_RULES: dict[str, tuple[str, str]] = {
    "approved_before_purchase": ("order_approved_at", "order_purchase_timestamp"),
    "carrier_before_approval": ("order_delivered_carrier_date", "order_approved_at"),
    "delivered_before_carrier": ("order_delivered_customer_date", "order_delivered_carrier_date"),
    "estimate_before_purchase": ("order_estimated_delivery_date", "order_purchase_timestamp"),
}


def flag_invalid_dates(orders: DataFrame) -> DataFrame:
    """order_id with one never-NULL boolean per milestone chronology rule."""
    return orders.select("order_id", *[_before(a, b).alias(name) for name, (a, b) in CHRONOLOGY_RULES.items()])


def audit_orders(orders: DataFrame, statuses=text.ALLOWED_STATUSES) -> DataFrame:
    """One row of nine counts over all order rows."""
    status = F.col("order_status")
    unexpected = status.isNotNull() & ~text.normalize_status(status).isin(*statuses)
    return orders.agg(
        F.count_if(text.is_blank_spaces("order_id")).alias("invalid_order_id_count"),
        F.count_if(text.is_blank_spaces("customer_id")).alias("invalid_customer_id_count"),
        F.count_if(text.is_blank_spaces("order_status")).alias("invalid_order_status_count"),
        F.count_if(unexpected).alias("unexpected_order_status_count"),
        F.count_if(F.col("order_purchase_timestamp").isNull()).alias("null_order_purchase_timestamp_count"),
        F.count_if(_before("order_approved_at", "order_purchase_timestamp")).alias("invalid_order_approved_at_count"),
        F.count_if(_before("order_delivered_carrier_date", "order_approved_at")).alias("invalid_order_delivered_carrier_date_count"),
        F.count_if(_before("order_delivered_customer_date", "order_delivered_carrier_date")).alias("invalid_order_delivered_customer_date_count"),
        F.count_if(_before("order_estimated_delivery_date", "order_purchase_timestamp")).alias("invalid_order_estimated_delivery_date_count"),
    ).select(*[F.col(c).cast("bigint") for c in [
        "invalid_order_id_count", "invalid_customer_id_count", "invalid_order_status_count",
        "unexpected_order_status_count", "null_order_purchase_timestamp_count",
        "invalid_order_approved_at_count", "invalid_order_delivered_carrier_date_count",
        "invalid_order_delivered_customer_date_count", "invalid_order_estimated_delivery_date_count"]])


def count_blank(df: DataFrame, column: str, name: str = "blank_category_count") -> DataFrame:
    return df.agg(F.count_if(text.is_blank(column)).cast("bigint").alias(name))


SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def rows_with_nulls(df: DataFrame, columns=SIZE_COLUMNS) -> DataFrame:
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def lookup_zip(geolocation: DataFrame, prefix: int) -> DataFrame:
    """Rows whose ZIP prefix, read as a whole number after trimming, equals ``prefix``.

    The digits of ``prefix`` must appear in any matching text, so a
    ``contains`` test runs first; it is a cheap string filter Spark can push
    into the scan, and the exact numeric test then decides.
    """
    c = F.col("geolocation_zip_code_prefix")
    digits = str(abs(int(prefix)))
    whole = F.when(F.trim(c).rlike(r"^[+-]?[0-9]+\z"), F.trim(c).try_cast("bigint"))  # a cast alone would also trim tabs
    return geolocation.filter(c.contains(digits)).filter(whole == F.lit(int(prefix)))


def _table_rules(table: str, df: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, violation predicate) pairs of the staging audit for one table."""
    if table == "order_items":
        ship = F.col("shipping_limit_date")
        bad_ship = (ship.isNotNull() & F.trim(ship).try_cast("timestamp_ntz").isNull()
                    if isinstance(df.schema["shipping_limit_date"].dataType, T.StringType) else F.lit(False))
        return [("invalid_shipping_limit_date", bad_ship),
                ("invalid_price", _amount_invalid(df, "price")),
                ("invalid_freight_value", _amount_invalid(df, "freight_value"))]
    if table == "shop_orders":
        status = F.col("order_status")
        return [
            ("invalid_order_id_count", text.is_blank_spaces("order_id")),
            ("invalid_customer_id_count", text.is_blank_spaces("customer_id")),
            ("invalid_order_status_count", text.is_blank_spaces("order_status")),
            ("unexpected_order_status_count", status.isNotNull() & ~text.normalize_status(status).isin(*text.ALLOWED_STATUSES)),
            ("null_order_purchase_timestamp_count", F.col("order_purchase_timestamp").isNull()),
            ("invalid_order_approved_at_count", _before("order_approved_at", "order_purchase_timestamp")),
            ("invalid_order_delivered_carrier_date_count", _before("order_delivered_carrier_date", "order_approved_at")),
            ("invalid_order_delivered_customer_date_count", _before("order_delivered_customer_date", "order_delivered_carrier_date")),
            ("invalid_order_estimated_delivery_date_count", _before("order_estimated_delivery_date", "order_purchase_timestamp")),
        ]
    if table == "order_payments":
        return [("payment_issues", any_payment_failure(df))]
    if table == "products":
        return [("blank_category", text.is_blank("product_category_name")),
                ("missing_sizes", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SIZE_COLUMNS]))]
    return []


def staging_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every staging check as rows of (check_name, table_name, column_name, violations).

    'missing' rows count missing values per column (zeros counted as
    missing), 'rule' rows carry the item, order, payment and product rules,
    and 'duplicate_keys' rows count the distinct key values held by more
    than one row.  Each table is scanned once for all its missing and rule
    counts -- one aggregate, partial per partition -- and once more for the
    grouping of its key.  ZIP prefixes are few, however many rows there are, so
    their groups carry the other counts and one scan does for both.
    """
    frames = []
    for table, df in tables.items():
        checks = [("missing", f.name, missing_predicate(f)) for f in df.schema.fields]
        checks += [("rule", name, rule) for name, rule in _table_rules(table, df)]
        key = DUPLICATE_KEY_COLUMNS.get(table)
        counts = [F.count_if(expr).alias(f"__v{i}") for i, (_, _, expr) in enumerate(checks)]
        if key in FEW_VALUES:
            per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *counts)
            one = per_key.agg(*[F.coalesce(F.sum(f"__v{i}"), F.lit(0)).alias(f"__v{i}") for i in range(len(checks))],
                              F.count_if(F.col("__n") > 1).alias(f"__v{len(checks)}"))
            checks.append(("duplicate_keys", key, None))
        else:
            one = df.agg(*counts)
        rows = F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                     F.col(f"__v{i}").cast("bigint").alias("violations"))
            for i, (check, column, _) in enumerate(checks)])
        frames.append(one.select(F.inline(rows)).select("check_name", F.lit(table).alias("table_name"),
                                                         "column_name", "violations"))
        if key and key not in FEW_VALUES:
            repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("violations")))
            frames.append(repeated.select(F.lit("duplicate_keys").alias("check_name"), F.lit(table).alias("table_name"),
                                          F.lit(key).alias("column_name"), "violations"))
    return _union(frames)
