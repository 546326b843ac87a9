"""From raw documents to a tokenized training mix, in five stages.

Each stage is a function of (spark, docs, source_dir) that returns a DataFrame.  ``run`` writes what a
stage returns as Parquet in the cluster's shared checkpoint folder, and the next stage reads it from there,
so a lost executor never repeats earlier stages.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporia.llm import lines, mixing, quality, simhash, tokens
from emporia.llm.tables import count_words, read_table
from emporia.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality.judge(docs).filter("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has, and drop documents of which nothing is left."""
    left = lines.drop_repeated_lines(docs)
    return left.filter((left.n_removed == 0) | (count_words("text") > 0)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for, repeating documents if need be."""
    weights = mixing.repeating_weights(docs)
    size = "mix_size"
    mixed = mixing.mix_sources(docs.withColumn(size, count_words("text")), weights, size=size, order_by=("doc_id", "text"))
    return mixing.repeat_documents(mixed, size).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokens.encode_documents(docs, tokens.read_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
