"""Writing tables and publishing sets of tables together.

Parquet has no multi-table transaction, so a set of tables (a warehouse
version) is written into a fresh version folder and then *published* by
appending one row to a small marker table.  Readers only look at the latest
published version, so a job that stops half-way leaves the previous version
current, and a rerun simply writes a new version.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``.

    By default an existing table is left alone and the write fails; pass
    ``mode="overwrite"`` to replace a table this library manages.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(tables: dict[str, DataFrame], max_parallel: int = 4, mode: str = "errorifexists") -> None:
    """Write independent tables (path -> DataFrame) as concurrent Spark jobs.

    Each write is its own job; submitting a few at once lets small tables
    share the cluster instead of waiting for each other.  The first failure
    is raised after all submitted writes have finished.
    """
    if len(tables) <= 1 or max_parallel <= 1:
        for path, df in tables.items():
            write_table(df, path, mode)
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        futures = [pool.submit(write_table, df, path, mode) for path, df in tables.items()]
    for f in futures:
        f.result()


def load_table(df: DataFrame, schema, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a table of ``schema``: columns picked by name and cast to its types.

    Casts follow ANSI rules, so a value that does not fit its target type
    (an amount too large for its decimal, text that is not a number) fails
    the load instead of being written as NULL.
    """
    from emporia.sources.raw import conform

    write_table(conform(df, schema), path, mode)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _markers(root: str) -> str:
    return f"{root}/_published"


def new_version_id() -> str:
    return uuid.uuid4().hex


def version_path(root: str, version: str) -> str:
    return f"{root}/versions/{version}"


def publish(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Make ``version`` the current one by appending a marker row."""
    marker = spark.range(1).select(
        F.lit(version).alias("version"),
        F.current_timestamp().alias("published_at"),
        F.lit(note).alias("note"),
    )
    marker.coalesce(1).write.mode("append").parquet(_markers(root))


def published(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """All published versions with their notes, in order: one short row each."""
    if not table_exists(spark, _markers(root)):
        return []
    rows = spark.read.parquet(_markers(root)).orderBy("published_at", "version").collect()
    return [(row["version"], row["note"]) for row in rows]


def current_version(spark: SparkSession, root: str) -> str | None:
    if not table_exists(spark, _markers(root)):
        return None
    row = (
        spark.read.parquet(_markers(root))
        .orderBy(F.col("published_at").desc(), F.col("version").desc())
        .select("version")
        .first()
    )
    return row["version"] if row else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{version_path(root, version)}/{table}")
