"""Loading text and numbers into declared column types, with an account of every value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import text

# Columns that the warehouse tables copy from their source, with their declared types.
COLUMN_TYPES = {
    "dim_customers": {"customer_id": "varchar(50)", "customer_unique_id": "varchar(50)", "customer_zip_code_prefix": "int",
                      "customer_city": "varchar(255)", "customer_state": "varchar(2)"},
    "dim_sellers": {"seller_id": "varchar(50)", "seller_zip_code_prefix": "int", "seller_city": "varchar(255)",
                    "seller_state": "varchar(2)"},
    "dim_products": {"product_id": "varchar(50)", "product_category_name": "varchar(255)", "product_weight_g": "decimal(10,2)",
                     "product_length_cm": "decimal(10,2)", "product_height_cm": "decimal(10,2)", "product_width_cm": "decimal(10,2)"},
    "fact_orders": {"order_id": "varchar(50)", "order_status": "varchar(50)"},
    "fact_order_items": {"order_id": "varchar(50)", "order_item_id": "int", "price": "decimal(10,2)", "freight_value": "decimal(10,2)"},
    "fact_payments": {"order_id": "varchar(50)", "payment_sequential": "int", "payment_type": "varchar(50)",
                      "payment_installments": "int", "payment_value": "decimal(12,2)"},
}


def typed(column: str, kind: str, source_kind: str) -> tuple[Column, Column]:
    """The value in its declared type, NULL if it does not fit; and whether there is a value at all."""
    value = F.col(column)
    if kind.startswith("varchar"):
        limit = int(kind[8:-1])
        fits = text.length_ignoring_trailing_spaces(column) <= limit
        # Trailing spaces beyond the limit are cut off, as a column of that length would do.
        return F.when(fits, F.substring(value, 1, limit)), value.isNotNull()
    if source_kind == "string":
        return F.when(text.only_digits(value), value.try_cast(kind)), ~text.is_blank_spaces(column)
    rounded = value if kind == "int" else F.round(value, 2)
    return rounded.try_cast(kind), value.isNotNull()


def account(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: how many values fit their type, are missing, or are refused."""
    found = []
    for table, columns in COLUMN_TYPES.items():
        kinds = dict(tables[table].dtypes)
        counts = []
        for column, kind in columns.items():
            value, present = typed(column, kind, kinds[column])
            counts += [F.count_if(present & value.isNotNull()).alias(f"{column} loaded"), F.count_if(~present).alias(f"{column} nulls"),
                       F.count_if(present & value.isNull()).alias(f"{column} rejected")]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                                  *[F.col(f"`{c} {n}`").cast("bigint").alias(n) for n in ("loaded", "nulls", "rejected")])
                         for c, kind in columns.items()])
        found.append(tables[table].agg(*counts).select(F.lit(table).alias("table_name"), F.inline(rows)))
    return reduce(DataFrame.unionByName, found)


def convert(table: str, rows: DataFrame) -> DataFrame:
    """The table's columns in their declared types."""
    kinds = dict(rows.dtypes)
    return rows.select(*[F.when(present, value).alias(c) for c, (value, present) in
                         ((c, typed(c, kind, kinds[c])) for c, kind in COLUMN_TYPES[table].items())])
