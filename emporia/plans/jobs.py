"""Jobs over a folder of source tables.

Every function here takes a SparkSession and the folder that holds the
source Parquet tables, and returns a DataFrame.  Jobs that publish tables
write them below the session's warehouse root (see ``emporia.session``) and
return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import dates
from emporia.operators import analytics, breaks, cleaning, cube, delivery, discovery, drift, estimates, geo, loading, people, places, quality, reports, warehouse
from emporia.plans.layers import counts_of, publish_layer, write_bronze, write_silver
from emporia.session import cut_lineage
from emporia.sources import raw, schemas, store


def _src(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [raw.read_source(spark, source_dir, n) for n in names]


# ---------------------------------------------------------------- sources

def ingest_raw_sources(spark: SparkSession, source_dir: str, source_format: str = "parquet",
                       null_value: str | None = None) -> DataFrame:
    """Copy the eight raw sources to bronze; one row per source with its counts.

    ``source_format="csv"`` reads ``<table>.csv`` exports instead of Parquet
    (``null_value``: the exports' NULL token, if any).
    """
    paths = write_bronze(spark, source_dir, source_format, null_value)
    widths = {name: len(schema.fields) for name, schema in schemas.RAW_SOURCES.items()}
    counted = counts_of(spark, paths)
    width = F.create_map(*[x for name, w in widths.items() for x in (F.lit(name), F.lit(w))])
    return counted.select("table_name", "row_count", width[F.col("table_name")].cast("int").alias("column_count"))


def load_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the category lookup exactly as stored and write it as a table."""
    return _write_and_read(spark, source_dir, "category_translation", raw.read_source(spark, source_dir, "category_translation"))


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: raw.read_source(spark, source_dir, name) for name in schemas.ALL_SOURCES}
    return quality.table_shapes(tables, schemas.ALL_SOURCES)


# ---------------------------------------------------------------- staging

def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.stage_customers(*_src(spark, source_dir, "customers"))


def staged_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.stage_geolocation(*_src(spark, source_dir, "geolocation"))


def staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.stage_products(*_src(spark, source_dir, "products"))


def staged_sellers(spark: SparkSession, source_dir: str, corrections=()) -> DataFrame:
    return cleaning.stage_sellers(*_src(spark, source_dir, "sellers"), corrections)


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze copies, the staging audit, then eight staged tables; counts per table."""
    bronze = write_bronze(spark, source_dir)
    silver, _ = write_silver(spark, source_dir, bronze)
    return counts_of(spark, silver)


def staging_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.staging_audit(raw.read_sources(spark, source_dir))


def deduplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one de-duplicated copy per raw table and report rows removed."""
    sources = {name: raw.read_source(spark, source_dir, name) for name in schemas.RAW_SOURCES}
    paths = publish_layer(spark, source_dir, "deduplicated", {name: cleaning.deduplicate(df) for name, df in sources.items()})
    frames = []
    for name, src in sources.items():
        total = src.agg(F.count(F.lit(1)).alias("row_count"))
        kept = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(total.withColumn("__one", F.lit(1)).join(kept.withColumn("__one", F.lit(1)), "__one").select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("removed_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    products, lookup = _src(spark, source_dir, "products", "category_translation")
    return cleaning.translate_categories(products, lookup)


# ---------------------------------------------------------------- profiling and audits

def profile_missing(spark: SparkSession, source_dir: str, zero_is_missing: bool = True) -> DataFrame:
    return quality.profile_missing(raw.read_sources(spark, source_dir), zero_is_missing)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys_all(raw.read_sources(spark, source_dir))


def distinct_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_city_counts(*_src(spark, source_dir, "customers", "geolocation"))


def non_lowercase_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.non_lowercase_cities(*_src(spark, source_dir, "customers", "geolocation"))


def city_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.value_frequencies(*_src(spark, source_dir, "geolocation"), "geolocation_city")


def irregular_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.irregular_values(*_src(spark, source_dir, "geolocation"), "geolocation_city")


def city_cleaning_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_preview(*_src(spark, source_dir, "geolocation"), "geolocation_city")


def strip_special_chars(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.strip_special_chars(*_src(spark, source_dir, "geolocation"), "geolocation_city")


def audit_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_order_items(*_src(spark, source_dir, "order_items"))


def audit_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_orders(*_src(spark, source_dir, "shop_orders"))


def zero_value_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.zero_value_rows(*_src(spark, source_dir, "order_items", "order_payments"))


def payment_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.payment_issues(*_src(spark, source_dir, "order_payments"))


def count_blank_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.count_blank(*_src(spark, source_dir, "products"), "product_category_name")


def products_missing_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rows_with_nulls(*_src(spark, source_dir, "products"))


def lookup_zip_prefix(spark: SparkSession, source_dir: str, prefix: int = 3170) -> DataFrame:
    return quality.lookup_zip(*_src(spark, source_dir, "geolocation"), prefix)


def flag_invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.flag_invalid_dates(*_src(spark, source_dir, "shop_orders"))


# ---------------------------------------------------------------- order-level measures

def order_delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.order_delivery_metrics(*_src(spark, source_dir, "shop_orders"))


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.order_date_keys(*_src(spark, source_dir, "shop_orders"))


def order_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_status_flags(*_src(spark, source_dir, "shop_orders"))


def item_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.item_quantities(*_src(spark, source_dir, "order_items"))


# ---------------------------------------------------------------- reports

def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overview_kpis(*_src(spark, source_dir, "shop_orders", "order_payments", "customers"))


def orders_revenue_by_quarter(spark: SparkSession, source_dir: str, by_year: bool = True) -> DataFrame:
    return reports.orders_revenue_by_quarter(*_src(spark, source_dir, "shop_orders", "order_payments"), by_year=by_year)


def revenue_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_over_time(*_src(spark, source_dir, "shop_orders", "order_payments"))


def payment_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_type_distribution(*_src(spark, source_dir, "order_payments"))


def top_cities(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return reports.top_cities(*_src(spark, source_dir, "shop_orders", "order_payments", "customers"), n=n)


def price_freight_by_quarter(spark: SparkSession, source_dir: str, by_year: bool = True) -> DataFrame:
    return reports.price_freight_by_quarter(*_src(spark, source_dir, "order_items", "shop_orders"), by_year=by_year)


def product_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_kpis(*_src(spark, source_dir, "order_items", "products", "sellers"))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(*_src(spark, source_dir, "order_items", "products"))


def revenue_by_price_tier(spark: SparkSession, source_dir: str, bounds=(50, 150), labels=("Low", "Mid", "High")) -> DataFrame:
    return reports.revenue_by_price_tier(*_src(spark, source_dir, "order_items"), bounds=bounds, labels=labels)


def top_bottom_categories(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.top_bottom_categories(*_src(spark, source_dir, "order_items", "products"), n=n)


def sliced_overview_kpis(spark: SparkSession, source_dir: str, years=(), categories=(),
                         states=(), statuses=()) -> DataFrame:
    """Headline figures for a slicer selection; an empty slicer filters nothing."""
    orders, payments, customers, items, products = _src(
        spark, source_dir, "shop_orders", "order_payments", "customers", "order_items", "products")
    return reports.sliced_overview_kpis(orders, payments, customers, items, products,
                                        years=years, categories=categories, states=states, statuses=statuses)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_performance(*_src(spark, source_dir, "shop_orders", "customers"))


def freight_ratio_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.freight_ratio_by_state(*_src(spark, source_dir, "order_items", "shop_orders", "customers"))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_performance(*_src(spark, source_dir, "order_items", "shop_orders", "order_reviews"))


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.review_score_by_delay(*_src(spark, source_dir, "order_reviews", "shop_orders"))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_payment_reconciliation(*_src(spark, source_dir, "order_items", "order_payments"))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_customers(*_src(spark, source_dir, "customers", "shop_orders", "order_payments"))


# ---------------------------------------------------------------- analytics

def top_sellers_per_category(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return analytics.top_sellers_per_category(*_src(spark, source_dir, "order_items", "products"), n=n)


def purchase_weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.purchase_weekday_hour_heatmap(*_src(spark, source_dir, "shop_orders", "order_payments"))


def credit_installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.credit_installment_profile(*_src(spark, source_dir, "order_payments"))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_yoy_growth(*_src(spark, source_dir, "order_items", "shop_orders", "products"))


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_value_percentiles(*_src(spark, source_dir, "shop_orders", "order_payments"))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(*_src(spark, source_dir, "shop_orders", "customers"))


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue_running_total(*_src(spark, source_dir, "shop_orders", "order_payments"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(*_src(spark, source_dir, "shop_orders", "customers"))


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_delivery_time_quantiles(*_src(spark, source_dir, "shop_orders", "customers"))


def approx_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_cities(*_src(spark, source_dir, "shop_orders", "customers"))


# ---------------------------------------------------------------- geography

def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.zip_centroids(*_src(spark, source_dir, "geolocation"))


def customer_geo_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.customer_geo_enrichment(*_src(spark, source_dir, "customers", "geolocation"))


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.seller_customer_distance(
        *_src(spark, source_dir, "order_items", "sellers", "shop_orders", "customers", "geolocation"))


def city_name_canonicalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.city_name_canonicalization(*_src(spark, source_dir, "geolocation"))


# ---------------------------------------------------------------- single warehouse tables

def _write_and_read(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one table on its own and return what was written."""
    return spark.read.parquet(publish_layer(spark, source_dir, f"tables/{name}", {name: df})[name])


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked and keyed customer dimension, written as a table."""
    dim = warehouse.dim_customers(*_src(spark, source_dir, "customers"))
    return _write_and_read(spark, source_dir, "dim_customers", dim)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = warehouse.dim_sellers(*_src(spark, source_dir, "sellers"))
    return _write_and_read(spark, source_dir, "dim_sellers", dim)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = warehouse.dim_products(*_src(spark, source_dir, "products"))
    return _write_and_read(spark, source_dir, "dim_products", dim)


def dim_date(spark: SparkSession, source_dir: str, start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    return _write_and_read(spark, source_dir, "dim_date", warehouse.dim_date(spark, start, end))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact, written after the customer and date dimensions it refers to."""
    dc = dim_customers(spark, source_dir)
    dim_date(spark, source_dir)
    fact = warehouse.fact_orders(*_src(spark, source_dir, "shop_orders"), dc)
    return _write_and_read(spark, source_dir, "fact_orders", fact)


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    dp = dim_products(spark, source_dir)
    ds = dim_sellers(spark, source_dir)
    dim_date(spark, source_dir)
    fact = warehouse.fact_order_items(*_src(spark, source_dir, "order_items"), dp, ds)
    return _write_and_read(spark, source_dir, "fact_order_items", fact)


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = warehouse.fact_payments(*_src(spark, source_dir, "order_payments"))
    return _write_and_read(spark, source_dir, "fact_payments", fact)


def _built_gold(spark: SparkSession, source_dir: str, materialize_facts: bool) -> dict[str, DataFrame]:
    """The seven gold tables built from the sources, without load refusals.

    With ``materialize_facts`` each fact with foreign keys is checkpointed
    once, so that a check reading it several times does not rebuild its joins.
    """
    staged = {n: raw.read_source(spark, source_dir, n) for n in
              ("customers", "sellers", "products", "shop_orders", "order_items", "order_payments")}
    staged["products"] = cleaning.stage_products(staged["products"])
    gold = warehouse.build_gold(spark, staged, check=False)
    if materialize_facts:
        for name in {table for table, *_ in warehouse.FOREIGN_KEYS}:
            gold[name] = cut_lineage(gold[name])
    return gold


def gold_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.gold_constraint_check(_built_gold(spark, source_dir, materialize_facts=False))


def gold_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.gold_orphan_keys(_built_gold(spark, source_dir, materialize_facts=True))


# ---------------------------------------------------------------- forecasting and learning

def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporia.operators import forecast
    return forecast.category_demand_forecast(*_src(spark, source_dir, "order_items", "shop_orders", "products"))


def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from emporia.operators import model
    return model.review_score_model(*_src(spark, source_dir, "order_reviews", "shop_orders", "order_items"))


def order_cancellation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_cancellation_by_state(*_src(spark, source_dir, "shop_orders", "customers"))


def seller_handoff_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_handoff_lateness(*_src(spark, source_dir, "order_items", "shop_orders"))


def delivery_promise_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_promise_accuracy(*_src(spark, source_dir, "shop_orders", "customers"))


def late_delivery_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_delivery_by_route(*_src(spark, source_dir, "order_items", "sellers", "shop_orders", "customers"))


def category_freight_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_freight_share(*_src(spark, source_dir, "order_items", "shop_orders", "products"))


def also_bought_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.also_bought_products(*_src(spark, source_dir, "order_items"))


def installment_mix_by_value_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.installment_mix_by_value_band(*_src(spark, source_dir, "order_payments"))


def review_response_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_response_by_category(*_src(spark, source_dir, "order_reviews", "order_items", "products"))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return people.customer_value_scores(*_src(spark, source_dir, "customers", "shop_orders", "order_payments"))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address versions of each person, written as a table."""
    history = people.customer_address_history(*_src(spark, source_dir, "customers", "shop_orders"))
    return _write_and_read(spark, source_dir, "customer_address_history", history)


def fiscal_calendar(spark: SparkSession, source_dir: str, first_month: int = 4) -> DataFrame:
    """Calendar with fiscal periods starting in ``first_month``, and what happened on each day."""
    return warehouse.fiscal_calendar(spark, *_src(spark, source_dir, "shop_orders", "order_items"), first_month)


def typed_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staged tables in the warehouse's column types if every value fits; account for all values."""
    names = ("customers", "sellers", "products", "shop_orders", "order_items", "order_payments")
    staged = dict(zip(loading.COLUMN_TYPES, _src(spark, source_dir, *names)))
    staged["dim_customers"] = cleaning.stage_customers(staged["dim_customers"])
    staged["dim_products"] = cleaning.stage_products(staged["dim_products"])
    found = cut_lineage(loading.account(staged))
    if found.filter("rejected > 0").isEmpty():
        publish_layer(spark, source_dir, "typed", {name: loading.convert(name, rows) for name, rows in staged.items()})
    return found


def delivery_time_with_open_orders(spark: SparkSession, source_dir: str, as_of="2018-10-17") -> DataFrame:
    return delivery.delivery_times(*_src(spark, source_dir, "shop_orders", "customers"), as_of)


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.open_orders(*_src(spark, source_dir, "shop_orders", "customers"))


def store_slicer_cube(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the slicer cube, store it, and read it back."""
    tables = cube.build_cube(*_src(spark, source_dir, "shop_orders", "order_payments", "customers", "order_items", "products"))
    return {name: spark.read.parquet(path) for name, path in publish_layer(spark, source_dir, "slicer_cube", tables).items()}


def slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures for every choice of the dashboard slicers, from the stored cube."""
    return cube.all_slices(store_slicer_cube(spark, source_dir))


def seller_city_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.repair_seller_cities(*_src(spark, source_dir, "sellers", "geolocation"))


def misspelt_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, sellers, geolocation = _src(spark, source_dir, "customers", "sellers", "geolocation")
    return places.misspelt_cities(places.city_counts(
        (customers, "customer_state", "customer_city"), (sellers, "seller_state", "seller_city"),
        (geolocation, "geolocation_state", "geolocation_city")))


def key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimal keys and dependencies of the eight raw tables."""
    return discovery.describe_tables(spark, raw.read_sources(spark, source_dir))


def load_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the prices, freight and payments of each purchase month with those of all earlier months.

    The summaries of the months are stored, and only they are compared.
    """
    orders, items, payments = _src(spark, source_dir, "shop_orders", "order_items", "order_payments")
    month = orders.filter("order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month"))
    sold, paid = items.join(month, "order_id"), payments.join(month, "order_id")
    summaries = drift.summarize({"price": sold, "freight_value": sold, "payment_value": paid})
    return drift.compare_loads(spark.read.parquet(publish_layer(spark, source_dir, "load_summaries", {"summaries": summaries})["summaries"]))


def revenue_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return breaks.revenue_breaks(*_src(spark, source_dir, "order_items", "shop_orders", "products"))
