"""Staging jobs: the cleanings applied between the raw and the staged layer.

Every job keeps every row (no filter, no de-duplication unless asked for)
and changes only the columns it names.  All of them are projections, so a
staging table is written in the same stage that reads its source.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions import text

DEFAULT_CATEGORY = "others"


def _apply(df: DataFrame, columns, fn) -> DataFrame:
    columns = [columns] if isinstance(columns, str) else list(columns)
    return df.withColumns({c: fn(c) for c in columns})


def standardize_text(df: DataFrame, columns) -> DataFrame:
    """Trim spaces and lower-case the given text columns."""
    return _apply(df, columns, text.standardize_city)


def fold_accent_columns(df: DataFrame, columns) -> DataFrame:
    """Trim, lower-case and accent-fold the given text columns; NULL stays NULL."""
    return _apply(df, columns, text.fold_accents)


def normalize_city_columns(df: DataFrame, columns) -> DataFrame:
    """Fold accents, then reduce names holding a non-letter to a-z words."""
    return _apply(df, columns, text.normalize_city)


def strip_special_columns(df: DataFrame, columns) -> DataFrame:
    """Delete every character other than ASCII letters, digits and spaces."""
    return _apply(df, columns, text.strip_special)


def stage_customers(customers: DataFrame) -> DataFrame:
    """Trim and lower-case ``customer_city``; nothing else changes."""
    return standardize_text(customers, "customer_city")


def stage_geolocation(geolocation: DataFrame) -> DataFrame:
    """Fold accents and normalize ``geolocation_city`` to a-z words."""
    return normalize_city_columns(geolocation, "geolocation_city")


def fill_blank(df: DataFrame, column: str, value: str = DEFAULT_CATEGORY) -> DataFrame:
    """Replace NULL, empty or whitespace-only values of ``column`` by ``value``."""
    return df.withColumn(column, F.when(text.is_blank(column), F.lit(value)).otherwise(F.col(column)))


def stage_products(products: DataFrame, default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Give blank product categories a default name."""
    return fill_blank(products, "product_category_name", default_category)


def staged_category(c: str = "product_category_name", default_category: str = DEFAULT_CATEGORY):
    """Column expression of the staged category."""
    return F.when(text.is_blank(c), F.lit(default_category)).otherwise(F.col(c))


def _corrections_frame(spark: SparkSession, corrections, key: str, column: str) -> tuple[DataFrame, bool]:
    if isinstance(corrections, DataFrame):
        frame = corrections.toDF(key, f"__new_{column}")
        repeated = frame.groupBy(key).count().filter("count > 1").limit(1).count()
        if repeated:
            raise ValueError(f"corrections list {key} more than once")
        return frame, False
    pairs = list(corrections)
    ids = [k for k, _ in pairs]
    if len(ids) != len(set(ids)):
        raise ValueError(f"corrections list a {key} more than once")
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(f"__new_{column}", T.StringType())])
    return spark.createDataFrame(pairs, schema), True


def apply_corrections(df: DataFrame, corrections, key: str, column: str) -> DataFrame:
    """Override ``column`` where ``key`` matches a correction exactly.

    ``corrections`` is a list of (key, value) pairs or a two-column DataFrame.
    A list lives in driver memory, so its size is known and it is broadcast;
    a DataFrame is joined normally and Spark decides from its size.  A key
    listed twice is an error.
    """
    if not isinstance(corrections, DataFrame) and not list(corrections):
        return df
    frame, small = _corrections_frame(df.sparkSession, corrections, key, column)
    frame = frame.withColumn("__hit", F.lit(True))
    joined = df.join(F.broadcast(frame) if small else frame, key, "left")
    return joined.select(*[
        (F.when(F.col("__hit"), F.col(f"__new_{column}")).otherwise(F.col(column)).alias(column)
         if c == column else F.col(c))
        for c in df.columns
    ])


def stage_sellers(sellers: DataFrame, corrections: Iterable = ()) -> DataFrame:
    """Override seller cities from a correction list keyed by ``seller_id``."""
    return apply_corrections(sellers, corrections, "seller_id", "seller_city")


def use_english_categories(products: DataFrame, lookup: DataFrame,
                           default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Products with the staged category replaced by its English name where the lookup has one.

    The lookup is a list of categories; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    english = lookup.select(
        F.col("product_category_name").alias("__raw"),
        F.col("product_category_name_english").alias("__english"),
    )
    staged = products.withColumn("__cat", staged_category(default_category=default_category))
    name = F.coalesce("__english", "__cat").alias("product_category_name")
    return (
        staged.join(english, staged["__cat"] == english["__raw"], "left")
        .select(*[name if c == "product_category_name" else F.col(c) for c in products.columns])
    )


def translate_categories(products: DataFrame, lookup: DataFrame,
                         default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    """product_id and its category as ``use_english_categories`` names it."""
    return use_english_categories(products.select("product_id", "product_category_name"), lookup, default_category)


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of each exactly repeated row (NULL equals NULL).

    Copies collapse in the map-side partial aggregate, so even a group of
    copies holding a large share of the table never reaches one task whole.
    """
    return df.distinct()


def _converted(c, current: T.DataType, target: T.DataType, timestamp_format: str | None):
    """``c`` as ``target``; text is trimmed first and text that does not parse becomes NULL."""
    if current == target:
        return c
    if isinstance(current, T.StringType):
        t = F.trim(c)
        if isinstance(target, T.TimestampNTZType) and timestamp_format:
            # A custom format parses in the session zone; converting back to
            # zone-less keeps the wall-clock value.
            return F.try_to_timestamp(t, F.lit(timestamp_format)).cast(T.TimestampNTZType())
        return t.try_cast(target)
    return c.try_cast(target)


def standardize_types(df: DataFrame, schema: T.StructType, timestamp_format: str | None = None) -> DataFrame:
    """Convert text columns to the types of ``schema``; unparseable text becomes NULL.

    Columns that already have the target type pass through.  Text is trimmed
    of spaces before conversion.  Timestamps in the standard layout are
    parsed zone-less; ``timestamp_format`` gives another layout.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[
        _converted(F.col(f.name), df.schema[f.name].dataType, f.dataType, timestamp_format).alias(f.name)
        for f in schema.fields
    ])


def standardize_report(text_tables: dict[str, DataFrame], schemas: dict[str, T.StructType],
                       timestamp_format: str | None = None) -> DataFrame:
    """Convert text tables to their typed schemas and count what did not parse.

    One row per column: table_name, column_name, target_type, present (values
    that are not blank), converted (non-NULL after conversion) and
    unparseable (present but NULL after conversion).  One aggregate per table
    computes the counts of all its columns.
    """
    frames = []
    for table, df in text_tables.items():
        schema = schemas[table]
        aggs = []
        for i, f in enumerate(schema.fields):
            as_text = F.col(f.name).cast("string")
            present = as_text.isNotNull() & (F.trim(as_text) != "")
            converted = _converted(F.col(f.name), df.schema[f.name].dataType, f.dataType, timestamp_format)
            aggs += [F.count_if(present).alias(f"__p{i}"), F.count_if(converted.isNotNull()).alias(f"__c{i}"),
                     F.count_if(present & converted.isNull()).alias(f"__u{i}")]
        rows = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("target_type"),
                     F.col(f"__p{i}").cast("bigint").alias("present"),
                     F.col(f"__c{i}").cast("bigint").alias("converted"),
                     F.col(f"__u{i}").cast("bigint").alias("unparseable"))
            for i, f in enumerate(schema.fields)])
        frames.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(rows)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
