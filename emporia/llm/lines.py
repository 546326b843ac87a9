"""Line dedup: remove from later documents the blocks of lines that an earlier one has.

1. Every line of at least ``min_words`` words is hashed, and so is every run of shorter lines that together
   have as many.  Such a line or run is rare: it recurs only where text was copied, while single short lines
   recur by chance and never link documents.
2. Each line or run links the documents that hold it to the first of them, so a line that a third of
   all documents share gives one link per document and not one per pair.
3. The two documents of a link are aligned by patience diff over their line hashes: lines that
   occur once in both are put in order and grown to blocks of equal lines.  Only the stretches that
   hold shared lines take part, so a long document is not sent along with every document
   that shares a line with it.
4. Blocks with at least ``min_words`` words are removed from the later document.  So are the runs of lines
   that an alignment leaves over: further copies of a block, and blocks in another order.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.sentences import runs
from emporia.llm.tables import payloads, read_table, row_key, text_length
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

MIN_WORDS = 8
#: Lines of a document that are aligned at once.
STRETCH = 1024


def common_blocks(one: list[int], other: list[int]) -> list[tuple[int, int, int]]:
    """Patience diff: blocks (start in one, start in other, length) of equal lines, in order in both."""
    found, open_ranges = [], [(0, len(one), 0, len(other))]
    while open_ranges:
        a, a_end, b, b_end = open_ranges.pop()
        same = 0
        while a + same < a_end and b + same < b_end and one[a + same] == other[b + same]:
            same += 1
        if same:
            found.append((a, b, same))
            a, b = a + same, b + same
        same = 0
        while a < a_end - same and b < b_end - same and one[a_end - same - 1] == other[b_end - same - 1]:
            same += 1
        if same:
            a_end, b_end = a_end - same, b_end - same
            found.append((a_end, b_end, same))
        if a == a_end or b == b_end:
            continue
        anchors = _increasing(_unique_in_both(one, a, a_end, other, b, b_end))
        for at, (i, j) in enumerate(anchors):
            # The range before each anchor, and after the last; the anchor line starts the next range's block.
            open_ranges.append((a, i, b, j))
            a, b = i, j
            if at == len(anchors) - 1:
                open_ranges.append((a, a_end, b, b_end))
    return _joined(sorted(found))


def _unique_in_both(one: list[int], a: int, a_end: int, other: list[int], b: int, b_end: int) -> list[tuple[int, int]]:
    once, once_there = Counter(one[a:a_end]), Counter(other[b:b_end])
    place = {line: j for j, line in enumerate(other[b:b_end], b) if once_there[line] == 1}
    return [(i, place[line]) for i, line in enumerate(one[a:a_end], a) if once[line] == 1 and line in place]


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that ascends in both places (patience sorting)."""
    tops: list[int] = []
    top_of: list[int] = []
    before: list[int | None] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(top_of[pile - 1] if pile else None)
        if pile == len(tops):
            tops.append(j)
            top_of.append(at)
        else:
            tops[pile], top_of[pile] = j, at
    chain, at = [], top_of[-1] if top_of else None
    while at is not None:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def repeated_places(lines: list[int], words: list[int], first: list[int], min_words: int) -> set[int]:
    """Places of the lines that lie in a run of at least ``min_words`` words that ``first`` has too."""
    gone = {k for a, _, n in common_blocks(lines, first) if sum(words[a:a + n]) >= min_words for k in range(a, a + n)}
    shared = set(first)
    if sum(n for k, (line, n) in enumerate(zip(lines, words)) if k not in gone and line in shared) < min_words:
        return gone
    # An alignment uses each line once and keeps the order; what it leaves over is looked up run by run.
    # Lines without words are passed over, so that a run has at most min_words lines.
    n_words, known, stretch = dict(zip(lines, words)), set(), []
    for line in [*first, None]:
        if line not in n_words:
            known.update(tuple(stretch[a:b]) for a, b in runs([n_words[x] for x in stretch], min_words))
            stretch = []
        elif n_words[line]:
            stretch.append(line)
    places = [k for k, n in enumerate(words) if n]
    for a, b in runs([words[k] for k in places], min_words):
        if tuple(lines[k] for k in places[a:b]) in known:
            gone.update(range(places[a], places[b - 1] + 1))
    return gone


def _line_table(docs: DataFrame) -> DataFrame:
    """``row``, hashes of the lines without surrounding white space, and words per line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words = [], []
            for data in payloads(batch.column(1)):
                lines = data.split(b"\n")
                hashes.append([xxhash.xxh3_64_intdigest(line.strip()) - (1 << 63) for line in lines])
                words.append([text_length(line) for line in lines])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64())),
                                              pa.array(words, pa.list_(pa.int32()))], names=["row", "lines", "words"])

    keyed = docs.select(row_key().alias("row"), "text")
    return keyed.mapInArrow(run, f"row {keyed.schema['row'].dataType.simpleString()}, lines array<long>, words array<int>")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Places of the lines to remove, as (``row``, ``removed`` array<int>), for documents that lose any.

    Documents are ordered by doc_id, NULL first, then by a hash of the text.
    """
    table = cut_lineage(_line_table(docs))
    places = _link_places(table, min_words)
    firsts = (places.groupBy("line").agg(F.min(F.struct("row", "at", "start", "end")).alias("first"), F.max("row").alias("last"))
              .filter(F.col("first.row") != F.col("last")).drop("last"))
    links = (join_lookup(places, firsts, "line").filter(F.col("row") != F.col("first.row"))
             .groupBy("row", F.col("first.row").alias("first_row"), F.floor(F.col("at") / STRETCH).alias("stretch"),
                      F.floor(F.col("first.at") / STRETCH).alias("first_stretch"))
             .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                  F.min("first.start").alias("first_start"), F.max("first.end").alias("first_end")))
    texts = table.dropDuplicates(["row"])
    later = links.join(texts, "row").select(
        "row", "start", _between("lines", "start", "end").alias("part"), _between("words", "start", "end").alias("part_words"),
        "first_row", "first_start", "first_end")
    earlier = texts.select(F.col("row").alias("first_row"), "lines")
    aligned = join_lookup(later, earlier, "first_row").select(
        "row", "start", "part", "part_words", _between("lines", "first_start", "first_end").alias("first_part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for i in range(batch.num_rows):
                start, lines, words, first = (batch.column(c)[i].as_py() for c in (1, 2, 3, 4))
                removed.append([start + k for k in sorted(repeated_places(lines, words, first, min_words))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.list_(pa.int32()))],
                                             names=["row", "removed"])

    schema = f"row {aligned.schema['row'].dataType.simpleString()}, removed array<int>"
    return (aligned.mapInArrow(run, schema).filter(F.size("removed") > 0)
            .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set("removed"))).alias("removed")))


def link_places(lines: list[int], words: list[int], min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """(hash, at, start, end) of what links a text to others, with the lines from ``start`` to ``end`` that surround it.

    A line of at least ``min_words`` words is surrounded by the shorter lines up to the long line before it
    and the one after it.  Between long lines, each shorter line starts a run that has ``min_words`` words; a copied
    passage may end inside the next run, which therefore belongs to the surroundings.
    """
    long_at = [-1, *(k for k, n in enumerate(words) if n >= min_words), len(lines)]
    for before, at, after in zip(long_at, long_at[1:], long_at[2:]):
        yield lines[at], at, before + 1, after
    for before, after in zip(long_at, long_at[1:]):
        places = [k for k in range(before + 1, after) if words[k]]
        found, total, end = [], 0, 0
        for start in range(len(places)):
            while end < len(places) and total < min_words:
                total += words[places[end]]
                end += 1
            if total < min_words:
                break
            found.append((start, end))
            total -= words[places[start]]
        for (start, end), following in zip(found, [*found[1:], None]):
            run = struct.pack(f"{end - start}q", *(lines[k] for k in places[start:end]))
            yield (xxhash.xxh3_64_intdigest(run) - (1 << 63), places[start], places[start] if start else before + 1,
                   places[following[1] - 1] + 1 if following else after)


def _link_places(table: DataFrame, min_words: int) -> DataFrame:
    """``row``, ``line``, ``at``, ``start`` and ``end`` of all that links documents, see ``link_places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, found = [], []
            for i, (lines, words) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                places = list(link_places(lines, words, min_words))
                found += places
                source += [i] * len(places)
            line, *others = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(line, pa.int64()), *(pa.array(c, pa.int32()) for c in others)],
                names=["row", "line", "at", "start", "end"])

    return table.mapInArrow(run, f"row {table.schema['row'].dataType.simpleString()}, line long, at int, start int, end int")


def _between(lines: str, start: str, end: str) -> Column:
    return F.slice(lines, F.col(start) + 1, F.col(end) - F.col(start))


def _joined(blocks: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Blocks that follow each other without a gap in both documents are one."""
    found: list[tuple[int, int, int]] = []
    for a, b, n in blocks:
        if found and (found[-1][0] + found[-1][2], found[-1][1] + found[-1][2]) == (a, b):
            found[-1] = (*found[-1][:2], found[-1][2] + n)
        else:
            found.append((a, b, n))
    return found


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with their texts cleared of repeated lines, and ``n_removed``, the number of lines removed.

    Every document stays, if need be with an empty text.  Repeated rows that agree in doc_id and
    text are one document and get the same text.  NULL texts stay NULL.
    """
    docs = docs.drop("n_removed")
    keyed = docs.select(F.struct(*docs.columns).alias("document"), row_key().alias("row"))
    joined = keyed.join(repeated_lines(docs, min_words), "row", "left").select("document.*", F.col("removed").alias("n_removed"))
    place = joined.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(place).to_pylist(), []
            for i, removed in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                counts.append(len(removed or ()))
                if removed:
                    gone = set(removed)
                    texts[i] = "\n".join([line for k, line in enumerate(texts[i].split("\n")) if k not in gone])
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_removed"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["n_removed long"])
    return joined.mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document has: doc_id, text, n_removed."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
