"""Substring dedup: remove passages of several sentences that occur before, in any document.

Every run of consecutive sentences is hashed, and equal runs of all documents meet by their
hash.  A sentence goes if a repeated run covers it, unless the run is the first of its
kind by document and place.

Runs slide over the text: at every sentence one run starts and one ends, each the shortest
with at least ``min_words`` words.  Counting words instead of sentences lets a passage be
found whether its sentences are long or short, and having runs in both directions covers a
repeated passage up to its first and last sentence.  A text with fewer words is one run as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import UNSPACED, is_unspaced, payloads, read_table, row_key, text_length
from emporia.operators.joins import join_lookup

MIN_WORDS = 20
#: A sentence ends after its full stop, question or exclamation mark, or with its line.
_SENTENCE = re.compile(rb"[^\n]*?(?:[.!?](?=\s)|\n|$)\s*")


#: A sentence with more words is cut into its clauses, and those with more after words that their checksum picks,
#: so that a copy with a changed word is still found around it, and text without full stops has sentences too.
LONG_SENTENCE = 24
_CLAUSE = re.compile(rb".+?(?:[,;:](?=\s)|$)\s*", re.DOTALL)


_WORD = re.compile(rb"\s*\S+\s*")

#: The same for texts with a script that has no spaces between words: its full stops and commas need no space
#: after them, and each character counts as a word where a clause is cut.
_UNSPACED_SENTENCE = re.compile(rb"[^\n]*?(?:[.!?](?=\s)|(?:%s)+|\n|$)\s*" % "。|！|？".encode())
_UNSPACED_CLAUSE = re.compile(rb".+?(?:[,;:](?=\s)|%s|$)\s*" % "，|、|；|：".encode(), re.DOTALL)
_UNSPACED_WORD = re.compile(rb"\s*(?:%s|(?:(?!%s)\S)+)\s*" % (UNSPACED.pattern, UNSPACED.pattern))


def _cut_at_words(clause: bytes, words: re.Pattern[bytes] = _WORD) -> list[bytes]:
    parts, start = [], 0
    for word in words.finditer(clause):
        if crc32(word[0].strip()) % 8 == 0:
            parts.append(clause[start:word.end()])
            start = word.end()
    return [*parts, clause[start:]] if start < len(clause) else parts


def split_sentences(text: bytes) -> list[bytes]:
    """The sentences with the white space that follows them; joined they give the text."""
    found = []
    if is_unspaced(text):
        for sentence in filter(None, _UNSPACED_SENTENCE.findall(text)):
            for clause in _UNSPACED_CLAUSE.findall(sentence) if text_length(sentence) > LONG_SENTENCE else [sentence]:
                found += _cut_at_words(clause, _UNSPACED_WORD) if text_length(clause) > LONG_SENTENCE else [clause]
        return found
    for sentence in _SENTENCE.findall(text):
        if len(sentence.split()) > LONG_SENTENCE:
            for clause in _CLAUSE.findall(sentence):
                found += _cut_at_words(clause) if len(clause.split()) > LONG_SENTENCE else [clause]
        elif sentence:
            found.append(sentence)
    return found


def runs(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """(first, last + 1) of the shortest runs that start or end at each place and have ``min_words`` words.

    ``words`` has the number of words at each place.
    """
    found, total, end = set(), 0, 0
    for start in range(len(words)):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        found.add((start, end))
        total -= words[start]
    total, start = 0, len(words)
    for end in range(len(words), 0, -1):
        while start and total < min_words:
            start -= 1
            total += words[start]
        if total < min_words:
            break
        found.add((start, end))
        total -= words[end - 1]
    return sorted(found)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` and ``places`` of all runs that are not the first of their kind.

    A place holds the first sentence and, in the last 16 bits, the number of sentences: each has a word, so there
    are about ``min_words`` of them at most.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, hashes, places = [], [], []
            for i, data in enumerate(payloads(batch.column(1))):
                sentences = split_sentences(data)
                words = [s.split() for s in sentences]
                # White space between sentences may differ from copy to copy.
                bare = [b" ".join(s) for s in words]
                counts = [text_length(s) for s in sentences] if is_unspaced(data) else [len(s) for s in words]
                for start, end in runs(counts, min_words) or ([(0, len(counts))] if any(counts) else []):
                    source.append(i)
                    hashes.append(xxhash.xxh3_64_intdigest(b" ".join(bare[start:end])) - (1 << 63))
                    places.append(start << 16 | end - start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), batch.column(0).take(pa.array(source, pa.int64())),
                 pa.array(places, pa.int64())], names=["hash", "row", "place"])

    keyed = docs.select(row_key().alias("row"), "text")
    found = keyed.mapInArrow(hash_runs, f"hash long, row {keyed.schema['row'].dataType.simpleString()}, place long")
    firsts = (found.groupBy("hash").agg(F.min(F.struct("row", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    return (join_lookup(found, firsts, "hash").filter(F.struct("row", "place") != F.col("first"))
            .groupBy("row").agg(F.collect_set("place").alias("places")))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated passages, and ``n_removed``, the number of sentences removed.

    Documents are ordered by doc_id, NULL first, then by a hash of the text.  Every document stays,
    if need be with an empty text.  Repeated rows that agree in doc_id and text are one document
    and get the same text.  NULL texts stay NULL.
    """
    docs = docs.drop("n_removed")
    keyed = docs.select(F.struct(*docs.columns).alias("document"), row_key().alias("row"))
    joined = keyed.join(repeated_runs(docs, min_words), "row", "left").select("document.*", F.col("places").alias("n_removed"))
    place = joined.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(place).to_pylist(), []
            for i, repeated in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                gone = {k for p in repeated or () for k in range(p >> 16, (p >> 16) + (p & 0xFFFF))}
                counts.append(len(gone))
                if gone:
                    sentences = split_sentences(texts[i].encode())
                    texts[i] = b"".join([s for k, s in enumerate(sentences) if k not in gone]).decode()
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_removed"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["n_removed long"])
    return joined.mapInArrow(run, schema)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages that occur before: doc_id, text, n_removed."""
    return drop_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
