"""Layer builders: bronze (raw copies), silver (staged), and their locations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cleaning, quality
from emporia.session import workspace
from emporia.sources import raw, schemas, store


def layer_path(spark: SparkSession, source_dir: str, layer: str, table: str) -> str:
    """Where the current copy of a layer's table is."""
    root = f"{workspace(spark, source_dir)}/{layer}"
    version = store.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return f"{store.version_path(root, version)}/{table}"


def publish_layer(spark: SparkSession, source_dir: str, layer: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write a layer's tables to a new folder and make it the current one; return their paths.

    Earlier copies stay, so tables that someone has read before remain readable.
    """
    root, version = f"{workspace(spark, source_dir)}/{layer}", store.new_version_id()
    paths = {name: f"{store.version_path(root, version)}/{name}" for name in tables}
    store.write_tables({paths[name]: df for name, df in tables.items()})
    store.publish(spark, root, version)
    return paths


def snapshot_layer(spark: SparkSession, tables: dict[str, DataFrame], root: str, layer: str,
                   mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Write every table under ``<root>/<layer>/<table>`` and read them back.

    Existing tables make the write fail unless ``mode="overwrite"`` is given.
    """
    paths = {name: f"{root}/{layer}/{name}" for name in tables}
    store.write_tables({paths[name]: df for name, df in tables.items()}, mode=mode)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def read_layer_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Full scan of one table of a layer written by ``snapshot_layer``."""
    return spark.read.parquet(f"{root}/{layer}/{table}")


def stage(tables: dict[str, DataFrame], seller_corrections=(), category_lookup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five staging cleanings; the other tables pass through unchanged.

    With a ``category_lookup``, product categories get their English names.
    """
    staged = dict(tables)
    staged["customers"] = cleaning.stage_customers(tables["customers"])
    staged["geolocation"] = cleaning.stage_geolocation(tables["geolocation"])
    staged["products"] = cleaning.stage_products(tables["products"])
    if category_lookup is not None:
        staged["products"] = cleaning.use_english_categories(staged["products"], category_lookup)
    staged["sellers"] = cleaning.stage_sellers(tables["sellers"], seller_corrections)
    return staged


def counts_of(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables, read back from storage."""
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_bronze(spark: SparkSession, source_dir: str, source_format: str = "parquet",
                 null_value: str | None = None, multiline: bool = True) -> dict[str, str]:
    """Copy the eight raw sources, in their fixed schemas, to bronze tables.

    ``source_format`` is ``parquet`` (``<table>.parquet``) or ``csv``
    (``<table>.csv`` exports with a header row; columns matched by name;
    ``null_value`` is the export's NULL token, if it has one).  CSV fields may
    hold line breaks; without any, ``multiline=False`` lets several tasks read
    one file.
    """
    frames = {}
    for name in schemas.RAW_SOURCES:
        if source_format == "csv":
            frames[name] = raw.read_csv_source(spark, f"{source_dir}/{name}.csv", name, null_value=null_value, multiline=multiline)
        else:
            frames[name] = raw.read_source(spark, source_dir, name)
    return publish_layer(spark, source_dir, "bronze", frames)


def write_silver(spark: SparkSession, source_dir: str, bronze_paths: dict[str, str],
                 seller_corrections=(), category_lookup: DataFrame | None = None) -> tuple[dict[str, str], str]:
    """Stage the bronze tables into silver, and write the staging audit beside them."""
    bronze = {name: spark.read.parquet(p) for name, p in bronze_paths.items()}
    paths = publish_layer(spark, source_dir, "silver", {**stage(bronze, seller_corrections, category_lookup),
                                                        "staging_audit": quality.staging_audit(bronze)})
    return paths, paths.pop("staging_audit")
