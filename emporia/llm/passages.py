"""Suffix-array dedup: remove every byte of a long string that also starts anywhere else.

A *window* is a string of ``length`` bytes.  Windows that occur twice are found in four steps:

1. *Chunks.*  In each window, one of its short strings is the anchor: the one with the
   smallest hash.  Neighbouring windows with one anchor form a chunk.  Equal windows have equal
   anchors, so only chunks with the same anchor can share a window.  A chunk that recurs as a whole is
   settled by counting, and so is one whose anchor occurs once.  What is left are the edges of
   copied passages.
2. *Suffix arrays.*  One copy of each undecided chunk goes into a shard of bounded size.  A shard
   sorts its suffixes, and neighbours with ``length`` bytes in common are equal windows.
3. *Merging.*  Shards hand over the fingerprints of their distinct windows in ranges of
   fingerprints.  For each range, the sorted list of every shard is looked up in that of all
   shards by binary search; what is found twice occurs in two shards.
4. *Removal.*  The repeated windows of each document are cut out of its text.

Anchors and shards depend on the text alone or on sizes, so neither a document with thousands of
copies nor a passage that most documents share meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.suffixes import common_prefixes, suffix_array
from emporia.llm.tables import payloads, read_table, row_key
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

LENGTH = 400
#: Bytes of text that are hashed at once, and bytes in a shard.
PIECE_BYTES = 1 << 20
SHARD_BYTES = 1 << 21
#: Fingerprints that one merging task looks up at once.
RANGE_PRINTS = 1 << 20

_PLACE_BITS = np.uint64(22)  # enough for a piece
_FACTOR = 0x9E3779B97F4A7C15
_SEPARATOR = np.array([254], np.uint8)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of the hash's factor and of its inverse, modulo 2**64."""
    powers = np.full(1 << int(_PLACE_BITS), _FACTOR, np.uint64)
    inverse = np.full(len(powers), pow(_FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return (_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)),
            np.multiply.accumulate(powers), np.multiply.accumulate(inverse))


class Hashes:
    """Hashes of any substring of a text of at most 4 MB, from running sums."""

    def __init__(self, text: np.ndarray):
        numbers, powers, self.inverse = _tables()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(numbers[text] * powers[:len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def cut_chunks(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Chunks of the texts that lie between ``bounds`` in ``text``.

    Returns the hash of each chunk's anchor, the hash of all its text, the number of its text, its
    first place and its number of windows.  The windows of a text are split among its chunks.
    """
    anchor = max(1, 2 * length // 3)
    span = length - anchor + 1  # anchors that a window has to choose from
    n_windows = len(text) - length + 1
    if n_windows < 1:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = Hashes(text)
    starts = np.arange(len(text) - anchor + 1)
    anchors = hashes.of(starts, starts + anchor)
    ranked = (anchors >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    # Smallest of every ``span`` neighbours: the rest of one block of that size, and the start of the next.
    blocks = np.concatenate([ranked, np.full(-len(ranked) % span + span, np.iinfo(np.uint64).max)]).reshape(-1, span)
    starting = np.minimum.accumulate(blocks, axis=1).ravel()
    ending = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = np.minimum(ending[:n_windows], starting[span - 1:span - 1 + n_windows])
    chosen &= (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    windows = np.arange(n_windows)
    owner = np.searchsorted(bounds, windows, side="right") - 1
    inside = windows + length <= bounds[owner + 1]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    after = np.append(first[1:], n_windows)
    first, after = first[inside[first]], after[inside[first]]
    content = _mixed(hashes.of(first, after - 1 + length) + (after - first).astype(np.uint64))
    return anchors[chosen[first].astype(np.int64)], content, owner[first], first - bounds[owner[first]], after - first


def _pieces(texts: Iterator[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]]:
    """Texts joined to about ``PIECE_BYTES``, their bounds, and (number of the text, place in it) of each part.

    A longer text is cut into parts that overlap, so that every window is in one of them.
    """
    parts, sources, size = [], [], 0
    for number, data in enumerate(texts):
        for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
            part = data[at:at + PIECE_BYTES + length - 1]
            if size and size + len(part) > PIECE_BYTES:
                yield _together(parts, sources)
                parts, sources, size = [], [], 0
            if len(part) >= length:
                parts.append(part)
                sources.append((number, at))
                size += len(part)
    if parts:
        yield _together(parts, sources)


def _together(parts: list[bytes], sources: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), sources


def _chunks(docs: DataFrame, length: int) -> DataFrame:
    """One row per chunk: anchor, content, row, start, windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, bounds, sources in _pieces(payloads(batch.column(1)), length):
                anchor, content, part, start, windows = cut_chunks(text, bounds, length)
                number, offset = np.array(sources, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).take(pa.array(number[part])), pa.array(start + offset[part]),
                     pa.array(windows.astype(np.int32))], names=["anchor", "content", "row", "start", "windows"])

    return docs.mapInArrow(run, f"anchor long, content long, row {_row_type(docs)}, start long, windows int")


def _row_type(frame: DataFrame) -> str:
    return frame.schema["row"].dataType.simpleString()


def _settle(chunks: DataFrame) -> DataFrame:
    """Chunks that share their anchor with another: ``repeated`` ones, and one copy of each in a dispute.

    An anchor is in dispute if its chunks differ.  Then one copy of each is marked ``sorted``.
    """
    anchors = (chunks.groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("disputed"))
               .filter("n > 1").drop("n"))
    shared = cut_lineage(join_lookup(chunks, anchors, "anchor"))
    copies = (shared.filter("disputed").groupBy("anchor", "content")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "windows")).alias("copy")))
    repeated = copies.filter("n > 1").select("anchor", "content", F.lit(True).alias("again"))
    settled = (join_lookup(shared, repeated, ["anchor", "content"], "left").filter("again OR NOT disputed")
               .select("row", "start", "windows", F.lit(False).alias("sorted")))
    return settled.union(copies.select("copy.*", F.lit(True).alias("sorted")))


def _build_shard(owners: list[dict], texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the distinct windows of some chunks, sorted, and their places; places of those that occur twice."""
    text = np.concatenate([part for t in texts for part in (t, _SEPARATOR)])
    starts = np.array([o["place"] for o in owners])
    order = suffix_array(text)
    # The text of a chunk is shorter than three windows.
    alike = common_prefixes(text, order, starts, 3 * length) >= length
    edges = np.zeros(len(text) + 1, np.int8)
    edges[starts] += 1
    edges[starts + np.array([o["windows"] for o in owners])] -= 1
    is_window = np.cumsum(edges[:-1]).astype(bool)[order]
    alike, order = alike[is_window], order[is_window]  # equal windows are neighbours, with nothing between them
    twice = order[alike | np.append(alike[1:], False)]
    distinct = order[~alike]
    prints = Hashes(text).of(distinct, distinct + length)
    by_print = np.argsort(prints)
    return prints[by_print], distinct[by_print], twice


def _sort_shards(chunks: DataFrame, length: int, ranges: int) -> DataFrame:
    """Build shards from the chunks of documents (row, text, chunks).

    Gives one row per shard and range of fingerprints, with the sorted fingerprints of distinct
    windows and their places in the shard as bytes.  A row with range -1 lists the ``owners`` of the shard's
    text, and the places of windows that occur twice in it.
    """
    names = ["shard", "range", "prints", "places", "owners"]
    first_prints = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def rows_of(number: int, owners: list[dict], texts: list[np.ndarray], row_type: pa.DataType) -> pa.RecordBatch:
        prints, places, twice = _build_shard(owners, texts, length)
        cuts = np.searchsorted(prints, first_prints)
        rows = [(number, i, part.tobytes(), at.astype(np.int32).tobytes(), None)
                for i, (part, at) in enumerate(zip(np.split(prints, cuts), np.split(places, cuts))) if len(part)]
        rows.append((number, -1, None, twice.astype(np.int32).tobytes(), owners))
        owner_type = pa.struct([("row", row_type), ("start", pa.int64()), ("windows", pa.int32()), ("place", pa.int32())])
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(owner_type)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, owners, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            row_type = batch.column(0).type
            for i, data in enumerate(payloads(batch.column(1))):
                row, text = batch.column(0)[i].as_py(), np.frombuffer(data, np.uint8)
                for chunk in batch.column(2)[i].as_py():
                    texts.append(text[chunk["start"]:chunk["start"] + chunk["windows"] - 1 + length])
                    owners.append({"row": row, "place": size, **chunk})
                    size += len(texts[-1]) + 1
                    if size > SHARD_BYTES:
                        yield rows_of(number, owners, texts, row_type)
                        number, owners, texts, size = number + 1, [], [], 0
        if texts:
            yield rows_of(number, owners, texts, row_type)

    return chunks.mapInArrow(run, "shard long, `range` int, prints binary, places binary, owners "
                                  f"array<struct<row: {_row_type(chunks)}, start: long, windows: int, place: int>>")


def _merge_shards(shards: DataFrame) -> DataFrame:
    """``shard`` and ``places`` of the windows that occur in another shard as well."""

    def merge(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(prints.as_py(), np.uint64) for prints in table.column("prints")]
        merged = np.sort(np.concatenate(lists))
        found = []
        for prints, places in zip(lists, table.column("places")):
            times = np.searchsorted(merged, prints, "right") - np.searchsorted(merged, prints, "left")
            found.append(np.frombuffer(places.as_py(), np.int32)[times > 1].tobytes())
        return pa.table({"shard": table.column("shard"), "places": pa.array(found, pa.binary())})

    return (shards.filter("`range` >= 0").select("shard", "range", "prints", "places")
            .groupBy("range").applyInArrow(merge, "shard long, places binary"))


def _owned_windows(shards: DataFrame, found: DataFrame) -> DataFrame:
    """Runs of repeated windows (row, start, windows) from their places in the shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_type = batch.column(0).type.value_type.field("row").type
            for owners, lists in zip(batch.column(0), batch.column(1)):
                places = np.unique(np.concatenate([np.frombuffer(p, np.int32) for p in lists.as_py()]))
                if not len(places):
                    continue
                owners = owners.as_py()
                starts = np.array([o["place"] for o in owners])
                owner = np.searchsorted(starts, places, side="right") - 1
                first = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner) != 0)]))
                rows = [(owners[o]["row"], owners[o]["start"] + at - owners[o]["place"], n) for o, at, n in
                        zip(owner[first], places[first].tolist(), np.diff(np.append(first, len(places))).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (row_type, pa.int64(), pa.int32()))],
                    names=["row", "start", "windows"])

    owners = shards.filter("`range` = -1").select("shard", "owners", "places")
    merged = found.groupBy("shard").agg(F.collect_list("places").alias("lists"))
    both = owners.join(merged, "shard", "left").select(
        "owners", F.concat(F.array("places"), F.coalesce("lists", F.array().cast("array<binary>"))).alias("lists"))
    row_type = shards.schema["owners"].dataType.elementType["row"].dataType.simpleString()
    return both.mapInArrow(run, f"row {row_type}, start long, windows int")


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of places where strings of ``length`` bytes start that also start elsewhere.

    ``docs`` has ``row`` and ``text``.  Returns ``row`` and ``runs``, an array of (start, windows), for documents with any.
    """
    settled = cut_lineage(_settle(_chunks(docs, length)))
    undecided = settled.filter("sorted").groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("chunks"))
    prints = settled.filter("sorted").agg(F.sum("windows")).first()[0] or 0
    shards = cut_lineage(_sort_shards(docs.join(undecided, "row"), length, prints // RANGE_PRINTS + 1))
    merged = _owned_windows(shards, _merge_shards(shards))
    return (settled.filter("NOT sorted").select("row", "start", "windows").union(merged)
            .groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("runs")))


def _covered(size: int, runs: list[dict] | None, length: int) -> np.ndarray:
    edges = np.zeros(size + 1, np.int64)
    for run in runs or ():
        edges[run["start"]] += 1
        edges[run["start"] + run["windows"] - 1 + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that is in a string of ``length`` bytes which also starts anywhere else.

    Strings are compared within and across documents, never over the end of one, and all their
    occurrences go.  A repeated row is another document.  Adds to ``docs``, in place of
    ``text``: n_bytes, n_removed, n_spans (runs of removed bytes), and ``kept`` (binary), the bytes that are left.
    NULL and empty texts have no bytes.  What is left may end in the middle of a character.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    docs = docs.drop(*added)
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*others).alias("others"), row_key().alias("row"), "text")
    joined = keyed.join(repeated_windows(keyed.select("row", "text"), length), "row", "left").select("others", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, runs in zip(payloads(batch.column(1)), batch.column(2)):
                if not runs.is_valid:
                    found.append((len(data), 0, 0, data))
                    continue
                gone = _covered(len(data), runs.as_py(), length)
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                found.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                names=["others", *added])

    schema = f"others {joined.schema['others'].dataType.simpleString()}, " + ", ".join(f"{n} {t}" for n, t in added.items())
    return joined.mapInArrow(run, schema).select("others.*", *added)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes, with sizes and a digest.

    ``kept_text`` is the text that is left, with a replacement character where a character was cut.
    """
    left = cut_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
