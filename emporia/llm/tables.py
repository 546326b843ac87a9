"""What the corpus operators share: reading tables, identifying rows, batches of text.

A row of ``documents`` is identified by ``row``: its doc_id together with a
hash of its text.  Ids may be NULL or repeated; two rows that agree in both
are copies of one row, and every operator gives them the same answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run without ASCII white space.  ``bytes.split()`` cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"
#: A UTF-8 character of a script that has no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]"
                      rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A struct that equals itself in joins and sorts by doc_id first, NULL ids included."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.lit(1), F.col(text)).alias("text"))


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def is_unspaced(text: bytes) -> bool:
    """Whether a text has characters of a script without spaces between words."""
    return not text.isascii() and UNSPACED.search(text) is not None


def text_length(text: bytes) -> int:
    """Words of a text; where a script has no spaces between words, two characters count as one more word."""
    n = len(text.split())
    return n if text.isascii() else n + len(UNSPACED.findall(text)) // 2


def payloads(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; NULL gives no bytes."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    elif pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return (value.as_py() or b"" for value in column)


def per_text(compute: Callable[[bytes], tuple], types: list[pa.DataType], names: list[str],
             text: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that replaces the text column by what ``compute`` returns for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [i for i, name in enumerate(batch.schema.names) if name != text]
            results = [compute(data) for data in payloads(batch.column(batch.schema.names.index(text)))]
            columns = list(zip(*results)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + [pa.array(c, t) for c, t in zip(columns, types)],
                names=[batch.schema.names[i] for i in kept] + names)

    return run
