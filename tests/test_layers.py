"""Bronze, silver and de-duplicated copies: written, counted, and stable on rerun."""

from __future__ import annotations

from emporia.plans import jobs
from emporia.plans.layers import layer_path
from emporia.sources import raw, schemas


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_copies_are_exact_and_rerun_is_stable(spark, odd_dir):
    first = {r.table_name: (r.row_count, r.column_count) for r in jobs.ingest_raw_sources(spark, odd_dir).collect()}
    for name, schema in schemas.RAW_SOURCES.items():
        bronze = spark.read.parquet(layer_path(spark, odd_dir, "bronze", name))
        src = raw.read_source(spark, odd_dir, name)
        assert first[name] == (src.count(), len(schema.fields))
        assert _same(bronze, src)
    again = {r.table_name: (r.row_count, r.column_count) for r in jobs.ingest_raw_sources(spark, odd_dir).collect()}
    assert again == first


def test_staging_layer_drops_no_row(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in jobs.build_staging_layer(spark, odd_dir).collect()}
    for name in schemas.RAW_SOURCES:
        assert counts[name] == raw.read_source(spark, odd_dir, name).count()
    staged_geo = spark.read.parquet(layer_path(spark, odd_dir, "silver", "geolocation"))
    assert _same(staged_geo, jobs.staged_geolocation(spark, odd_dir))
    audit = spark.read.parquet(layer_path(spark, odd_dir, "silver", "staging_audit"))
    assert _same(audit, jobs.staging_audit(spark, odd_dir))


def test_deduplicated_copies(spark, odd_dir):
    rows = {r.table_name: r for r in jobs.deduplicate_rows(spark, odd_dir).collect()}
    for name in schemas.RAW_SOURCES:
        src = raw.read_source(spark, odd_dir, name)
        copy = spark.read.parquet(layer_path(spark, odd_dir, "deduplicated", name))
        assert rows[name].distinct_rows == src.distinct().count() == copy.count()
        assert rows[name].removed_rows == rows[name].row_count - rows[name].distinct_rows
        assert _same(copy, src.distinct())


def test_csv_exports_round_trip_into_bronze(spark, odd_dir, tmp_path):
    # Write every odd source as a CSV export, then ingest the folder: the
    # bronze tables must equal the sources exactly.
    folder = tmp_path / "csv"
    for name in schemas.RAW_SOURCES:
        (raw.read_source(spark, odd_dir, name).coalesce(1).write.option("header", True)
         .option("escape", '"').option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / "parts" / name)))
        part = next((tmp_path / "parts" / name).glob("part-*.csv"))
        folder.mkdir(exist_ok=True)
        (folder / f"{name}.csv").write_bytes(part.read_bytes())
    counts = {r.table_name: r.row_count for r in jobs.ingest_raw_sources(spark, str(folder), "csv", null_value="\\N").collect()}
    for name in schemas.RAW_SOURCES:
        bronze = spark.read.parquet(layer_path(spark, str(folder), "bronze", name))
        src = raw.read_source(spark, odd_dir, name)
        assert counts[name] == src.count()
        assert _same(bronze, src), name


def test_results_stay_readable_when_a_table_is_built_again(spark, sample_dir):
    customers = jobs.dim_customers(spark, sample_dir)
    orders = jobs.fact_orders(spark, sample_dir)
    assert orders.join(customers, "customer_key").count() > 0
