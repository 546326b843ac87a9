"""Readers for the raw marketplace sources.

Each source is read with its fixed schema: columns are selected by name and
cast to the schema's type, so a file whose columns are reordered, or that
carries extra columns, still loads correctly.  Nothing is cleaned here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.sources import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A missing column is an error; extra columns are dropped.  Casting a column
    that already has the right type is a no-op, so typed sources pass through
    unchanged.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source is missing columns {missing}")
    return df.select(*[
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet source from ``source_dir`` in its fixed schema."""
    schema = schemas.ALL_SOURCES[table]
    return conform(spark.read.parquet(source_path(source_dir, table)), schema)


def read_sources(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    names = list(tables) if tables is not None else list(schemas.RAW_SOURCES)
    return {name: read_source(spark, source_dir, name) for name in names}


def read_csv_source(spark: SparkSession, path: str, table: str, multiline: bool = True,
                    null_value: str | None = None) -> DataFrame:
    """Read a CSV export of one source, matching columns by header.

    Every column is first read as text, then selected by name and cast to
    its type; a value that does not parse is a load error (ANSI cast),
    because the raw layer keeps values exactly as delivered.  ``multiLine``
    keeps quoted line breaks inside one record; it also stops one file from
    being split between tasks, which is the price of correctness for such
    files.  Spaces around values are kept.  By default an empty field, quoted
    or not, reads as NULL; an export that marks NULL with a token of its own
    (for example a backslash followed by N) passes it as ``null_value`` so that empty text stays
    empty.
    """
    schema = schemas.ALL_SOURCES[table]
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    text = reader.csv(path)
    renamed = text.toDF(*[c.lstrip("﻿").strip() for c in text.columns])
    return conform(renamed, schema)


def read_category_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the category lookup CSV (UTF-8, possibly with a byte-order mark)."""
    return read_csv_source(spark, path, "category_translation")
