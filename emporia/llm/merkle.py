"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Leaves are runs of about eight words of a paragraph (a line), so that long paragraphs
can be compared in part.  A leaf ends where the checksums of two words in a row say so, which
brings leaves back into step after words were added or removed.  Paragraphs form sections; a section ends at a blank line, or at
a paragraph whose own digest says so, which keeps sections in step after an insertion.
A section's digest is that of its lines' digests, and the root is the digest of the sections'.

A fingerprint is written as ``root;section:leaves,leaves;section:...``: the root and
section digests in full, and the leaf digests of each paragraph.  Equal roots mean equal
texts.  Where roots differ, sections with equal digests are skipped, and the leaves of
the others show where the texts differ.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.tables import read_table
from emporia.session import cut_lineage

LEAF_WORDS = 8
#: Three bytes of a leaf's digest are four digits in base 64.
LEAF_DIGITS = 4
#: A leaf ends after so many words in any case, so that repetitive text has several.
MOST_WORDS = 32
_WORD = re.compile(rb"\S+")


def split_leaves(line: bytes) -> list[bytes]:
    """The leaves of a line, without the white space between them."""
    found, start, end, n, before = [], 0, 0, 0, 0
    for word in _WORD.finditer(line):
        if not n:
            start = word.start()
        end, n, checksum = word.end(), n + 1, crc32(word[0])
        if (checksum ^ before >> 1) % LEAF_WORDS == 0 or n == MOST_WORDS:
            found.append(line[start:end])
            n = 0
        before = checksum
    return [*found, line[start:end]] if n else found


def fingerprint(text: bytes) -> str:
    """The tree of a text, see above.  An empty text has a root and no section."""
    root, sections, lines, paragraphs = hashlib.blake2b(digest_size=16), [], [], []

    def close() -> None:
        section = xxhash.xxh3_128(b"".join(lines))
        root.update(section.digest())
        if paragraphs:
            sections.append(f"{section.hexdigest()[:16]}:{','.join(paragraphs)}")
        lines.clear()
        paragraphs.clear()

    for line in text.split(b"\n"):
        lines.append(xxhash.xxh3_128_digest(line))
        leaves = base64.b64encode(b"".join([xxhash.xxh3_64_digest(run)[:3] for run in split_leaves(line)])).decode()
        if leaves:
            paragraphs.append(leaves)
        if not leaves or xxhash.xxh3_64_intdigest(leaves) % 8 == 0:
            close()
    close()
    return ";".join([root.hexdigest(), *sections])


def _sections(tree: str) -> Counter:
    return Counter(tree.split(";")[1:])


def _leaves(sections: Counter) -> Counter:
    found: Counter = Counter()
    for section, times in sections.items():
        for paragraph in section.partition(":")[2].split(","):
            for i in range(0, len(paragraph), LEAF_DIGITS):
                found[paragraph[i:i + LEAF_DIGITS]] += times
    return found


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common: 1 for equal texts, 0 if nothing agrees."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = _sections(one), _sections(other)
    alike = a & b
    same, only_a, only_b = _leaves(alike).total(), _leaves(a - alike), _leaves(b - alike)
    total = 2 * same + only_a.total() + only_b.total()
    return 2 * (same + (only_a & only_b).total()) / total if total else 0.0


def changed_paragraphs(one: str, other: str) -> list[int]:
    """Places, among the paragraphs with words of the first text, of those that the second text lacks."""
    kept = Counter(p for section in _sections(other).elements() for p in section.partition(":")[2].split(","))
    changed, place = [], 0
    for section in one.split(";")[1:]:
        for paragraph in section.partition(":")[2].split(","):
            if kept[paragraph]:
                kept[paragraph] -= 1
            else:
                changed.append(place)
            place += 1
    return changed


def _compare(doc_id: int | None, text: str, following: str, tree: str, next_tree: str) -> tuple:
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    edited_tree = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), tree, edited_tree,
            likeness(tree, edited_tree), likeness(tree, next_tree))


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_EDGE = "block int, first_text string, last_id long, last_text string"
_RESULT_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_EDGE_TYPES = [pa.int32(), pa.string(), pa.int64(), pa.string()]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare it with that copy and the next document.

    The edited copy has the last half of the text (rounded down, in code points) replaced by
    as many characters of the next document, or by all of them if it has fewer.  Documents
    follow each other by doc_id, then by text; NULL ids come first; the last one is followed
    by the first.  A NULL text counts as empty.

    Texts are moved once, into ranges of doc_id; a row finds its successor next to it.  Only
    the first and last row of each range are matched up afterwards.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("hash", F.xxhash64("text")))
    ordered = ordered.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = before = None
        block = 0
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                doc_id, text = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                tree = fingerprint(text.encode())
                if before is None:
                    first, block = text, batch.column(2)[i].as_py()
                else:
                    found.append(_compare(before[0], before[1], text, before[2], tree))
                before = (doc_id, text, tree)
            if found:
                yield _batch(found, _RESULT_TYPES, [(None,) * 4] * len(found), _EDGE_TYPES)
        if before is not None:
            yield _batch([(None,) * 7], _RESULT_TYPES, [(block, first, before[0], before[1])], _EDGE_TYPES)

    names = [part.split()[0] for part in f"{_RESULT}, {_EDGE}".split(", ")]

    def _batch(rows: list, types: list, edges: list, edge_types: list) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip([*zip(*rows), *zip(*edges)], types + edge_types)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    both = cut_lineage(ordered.mapInArrow(run, f"{_RESULT}, {_EDGE}"))
    edges = both.filter("block IS NOT NULL").select("block", "first_text", "last_id", "last_text")
    # One small row per range decides which range follows which; the texts are then joined by range.
    blocks = edges.select("block")
    everything = Window.partitionBy().orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = blocks.select("block", F.coalesce(F.lead("block").over(Window.partitionBy().orderBy("block")),
                                                  F.first("block").over(everything)).alias("next_block"))
    starts = edges.select(F.col("block").alias("next_block"), F.col("first_text").alias("next_text"))
    pairs = edges.join(following, "block").join(starts, "next_block").select("last_id", "last_text", "next_text")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, after in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(_compare(doc_id, text, after, fingerprint(text.encode()), fingerprint(after.encode())))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, _RESULT_TYPES)]
            yield pa.RecordBatch.from_arrays(columns, names=names[:7])

    return both.filter("block IS NULL").select(*names[:7]).union(pairs.mapInArrow(finish, _RESULT))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited copy and to the next document."""
    return compare_with_next(read_table(spark, source_dir, "documents").select("doc_id", "text"))
