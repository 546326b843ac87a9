"""Plan checks: no Python in the data path, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from emporia.operators.keys import add_surrogate_key
from emporia.plans import jobs
from emporia.sources import raw

READ_ONLY_JOBS = [
    "overview_kpis", "top_cities", "revenue_over_time", "payment_type_distribution", "revenue_by_category",
    "seller_performance", "delivery_performance", "order_value_percentiles", "monthly_cohort_retention",
    "zip_centroids", "seller_customer_distance", "staging_audit", "profile_missing", "approx_top_cities",
    "top_sellers_per_category", "category_yoy_growth", "order_payment_reconciliation", "staged_geolocation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    plan = _plan(jobs.lookup_zip_prefix(spark, sample_dir))
    assert "StringContains(geolocation_zip_code_prefix,3170)" in plan
    plan = _plan(jobs.audit_order_items(spark, sample_dir))
    # On typed input the shipping-date rule is constant, so only price and freight are read.
    assert "ReadSchema: struct<price:double,freight_value:double>" in plan


def test_surrogate_keys_do_not_shuffle_rows(spark, sample_dir):
    items = raw.read_source(spark, sample_dir, "order_items")
    plan = add_surrogate_key(items, "k")._jdf.queryExecution().sparkPlan().toString()
    # The only exchange aggregates one count per input partition.
    assert plan.count("Exchange") <= 2
    assert "SortMergeJoin" not in plan


def test_item_fact_lookups_are_salted(spark, sample_dir):
    from emporia.operators import warehouse

    items = raw.read_source(spark, sample_dir, "order_items")
    dp = warehouse.dim_products(raw.read_source(spark, sample_dir, "products"))
    ds = warehouse.dim_sellers(raw.read_source(spark, sample_dir, "sellers"))
    plan = warehouse.fact_order_items(items, dp, ds)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("__salt") >= 2


def test_geolocation_is_audited_in_one_scan(spark, sample_dir):
    from emporia.operators import quality

    table = raw.read_source(spark, sample_dir, "geolocation")
    assert _plan(quality.staging_audit({"geolocation": table})).count("FileScan parquet") == 1
    counts = {(r.check_name, r.column_name): r.violations for r in quality.staging_audit({"geolocation": table.limit(0)}).collect()}
    assert len(counts) == len(table.columns) + 1 and set(counts.values()) == {0}


def test_items_are_counted_before_the_fact_is_built(spark, sample_dir):
    from emporia.operators import warehouse

    items, products, sellers = (raw.read_source(spark, sample_dir, name) for name in ("order_items", "products", "sellers"))
    fact = warehouse.fact_order_items(items, warehouse.dim_products(products), warehouse.dim_sellers(sellers))
    assert fact._jdf.queryExecution().sparkPlan().toString().count("order_items.parquet") == 1
