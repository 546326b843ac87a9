"""Fixed schemas of the raw sources and of the warehouse tables.

Sources are never read with schema inference: every reader selects these
columns by name and casts them to these types.  The ``lenght`` spelling in the
product columns is the source's own.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", DT),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Source table name -> fixed schema.  The order table is delivered as
# ``shop_orders``; the eight transactional sources come first, the category
# lookup last.
RAW_SOURCES: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
}

ALL_SOURCES: dict[str, T.StructType] = {**RAW_SOURCES, "category_translation": CATEGORY_TRANSLATION}

# Warehouse (gold) schemas.  Surrogate keys are 64-bit so that no table is
# capped at 2^31 rows.
DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_key", L, False),
    T.StructField("customer_id", S, True),
    T.StructField("customer_unique_id", S, True),
    T.StructField("customer_zip_code_prefix", I, True),
    T.StructField("customer_city", S, True),
    T.StructField("customer_state", S, True),
])

DIM_SELLERS = T.StructType([
    T.StructField("seller_key", L, False),
    T.StructField("seller_id", S, True),
    T.StructField("seller_zip_code_prefix", I, True),
    T.StructField("seller_city", S, True),
    T.StructField("seller_state", S, True),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_key", L, False),
    T.StructField("product_id", S, True),
    T.StructField("product_category_name", S, True),
    T.StructField("product_weight_g", T.DecimalType(10, 2), True),
    T.StructField("product_length_cm", T.DecimalType(10, 2), True),
    T.StructField("product_height_cm", T.DecimalType(10, 2), True),
    T.StructField("product_width_cm", T.DecimalType(10, 2), True),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", I, False),
    T.StructField("date_value", DT, False),
    T.StructField("year", I, False),
    T.StructField("month", I, False),
    T.StructField("day", I, False),
    T.StructField("quarter", I, False),
    T.StructField("week_of_year", I, False),
    T.StructField("weekday", I, False),
])

FACT_ORDERS_COLUMNS = [
    "order_key", "order_id", "customer_key", "order_status",
    "order_purchase_date_key", "order_approved_date_key", "order_carrier_date_key",
    "order_delivered_date_key", "order_estimated_delivery_date_key",
    "delivery_delay_days", "actual_delivery_time_days",
]

FACT_ORDER_ITEMS_COLUMNS = [
    "order_item_key", "order_id", "order_item_id", "product_key", "seller_key",
    "shipping_limit_date_key", "price", "freight_value",
]

FACT_PAYMENTS_COLUMNS = [
    "payment_key", "order_id", "payment_sequential", "payment_type",
    "payment_installments", "payment_value",
]

GOLD_TABLES = [
    "dim_customers", "dim_sellers", "dim_products", "dim_date",
    "fact_orders", "fact_order_items", "fact_payments",
]
