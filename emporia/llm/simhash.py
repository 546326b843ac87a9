"""Near-duplicates by SimHash, found with tables of distances to pivots.

A fingerprint has 64 bits, and two texts are linked if their fingerprints differ in
at most ``max_bits`` of them.  Documents with one fingerprint are one node, so groups
of copies cost nothing.  Distinct fingerprints are compared inside buckets:

* *Buckets.*  Cut the bits that a bucket leaves open into ``max_bits + 1`` blocks.  Two
  linked fingerprints agree in at least one block, so they meet in the bucket of that
  block.  Buckets that hold too many fingerprints are cut again in the same way, until
  all are small; no link is lost and no bucket grows with the data.
* *Pivot distances.*  Every fingerprint has a table of Hamming distances to a fixed set
  of reference fingerprints.  By the triangle inequality, the distances of two linked
  fingerprints to any pivot differ by at most ``max_bits``.  Buckets are sorted by the
  distance to the first pivot, so a fingerprint is only held against those next to it,
  and pairs that differ more at any other pivot are discarded.
* *Verification.*  The differing bits of the surviving pairs are counted.

Each bucket gives a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import payloads, read_table, row_key
from emporia.operators.components import connected_components
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that a bucket may hold before it is cut further.
BUCKET_ROWS = 256
#: Reference fingerprints: 16 fixed, random-looking ones.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(16)], np.uint64)


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' hashes have it.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the unpacked bits of very long texts
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the column ``text`` by ``bits``, its fingerprint as a signed long."""
    kept = [f for f in docs.schema if f.name not in ("text", "bits")]
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(data, shingle_words) for data in payloads(batch.column(place))),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.names.index(f.name)) for f in kept), pa.array(found.view(np.int64))],
                names=[*(f.name for f in kept), "bits"])

    return docs.mapInArrow(run, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["bits long"]))


def _blocks(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` blocks of the bits it leaves open."""
    open_bits = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(open_bits) * i // parts for i in range(parts + 1)]
    masks = {mask | sum(1 << i for i in open_bits[a:b]) for a, b in zip(cuts, cuts[1:])}
    return sorted(masks)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(nodes: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges ``src``, ``dst`` that connect all of the distinct fingerprints ``bits`` that are linked.

    Fingerprints in one component of the edges are those connected by links of at most
    ``max_bits`` differing bits.
    """
    masks, found = [0], None
    members = nodes.select("bits")
    while True:
        finer = sorted({m for mask in masks for m in _blocks(mask, max_bits + 1)})
        # Every open bucket goes on with the blocks of its own mask.
        choices = {mask: F.array(*[F.lit(_signed(m)) for m in _blocks(mask, max_bits + 1)]) for mask in masks}
        if len(masks) == 1:
            split = F.explode(choices[masks[0]])
        else:
            table = F.create_map(*[x for mask, blocks in choices.items() for x in (F.lit(_signed(mask)), blocks)])
            split = F.explode(table[F.col("mask")])
        members = (members.select("bits", split.alias("mask"))
                   .withColumn("shared", F.col("bits").bitwiseAND(F.col("mask"))).distinct())
        sizes = members.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        members = cut_lineage(join_lookup(members, sizes, ["mask", "shared"]))
        small = members.filter(F.col("n") <= bucket_rows)
        edges = _link_buckets(small, max_bits)
        found = edges if found is None else found.union(edges)
        members = members.filter(F.col("n") > bucket_rows)
        masks = finer
        if members.isEmpty():
            return found


def _link_buckets(members: DataFrame, max_bits: int) -> DataFrame:
    first = F.lit(_signed(int(PIVOTS[0])))
    ordered = (members.select("mask", "shared", "bits", F.bit_count(F.col("bits").bitwiseXOR(first)).alias("distance"))
               .repartition("mask", "shared").sortWithinPartitions("mask", "shared", "distance", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            rows = np.concatenate([rest, rows])
            if not len(rows):
                continue
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))  # the last bucket may go on
            rest = rows[last:]
            yield _forest(rows[:last], max_bits)
        yield _forest(rest, max_bits)

    return ordered.mapInArrow(run, "src long, dst long")


def _forest(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within whole buckets (mask, shared, bits), as an edge from each node to its component's first."""
    n = len(rows)
    bits = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
    bucket = np.cumsum(np.r_[False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]) if n else np.empty(0, np.int64)
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int16)
    lefts, rights = [], []
    near = np.arange(n)
    for step in range(1, n):
        near = near[near + step < n]
        near = near[(bucket[near + step] == bucket[near]) & (distances[near + step, 0] - distances[near, 0] <= max_bits)]
        if not len(near):
            break
        alike = near[np.abs(distances[near + step] - distances[near]).max(axis=1) <= max_bits]
        alike = alike[np.bitwise_count(bits[alike] ^ bits[alike + step]) <= max_bits]
        lefts.append(alike)
        rights.append(alike + step)
    label = np.arange(n)
    if lefts:
        left, right = np.concatenate(lefts), np.concatenate(rights)
        while True:
            low = np.minimum(label[left], label[right])
            if (label[left] == low).all() and (label[right] == low).all():
                break
            np.minimum.at(label, left, low)
            np.minimum.at(label, right, low)
            label = label[label]
    joined = label != np.arange(n)
    signed = bits.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[label[joined]]), pa.array(signed[joined])], names=["src", "dst"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``row`` (see ``tables.row_key``), ``bits`` and ``first``, the smallest ``row`` that
    can be reached over links, which is the document's own if it has none.  Texts without
    words, NULL included, have fingerprint 0 and are linked like others.
    """
    signed = cut_lineage(fingerprints(docs.select(row_key().alias("row"), "text"), shingle_words))
    nodes = cut_lineage(signed.groupBy("bits").agg(F.min("row").alias("first"), F.min("row.id").alias("first_id")))
    joined = connected_components(cut_lineage(links(nodes, max_bits))).select(F.col("node").alias("bits"), "component")
    known = nodes.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    firsts = known.groupBy("component").agg(F.min("first").alias("first"), F.min("first_id").alias("first_id"))
    return join_lookup(signed, known.select("bits", "component").join(firsts, "component").drop("component"), "bits")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Of repeated rows that agree in doc_id and text, one stays.
    """
    firsts = near_duplicates(docs, shingle_words, max_bits).select(F.col("first").alias("row")).distinct()
    columns = docs.columns
    keyed = docs.select(F.struct(*columns).alias("document"), row_key().alias("row"))
    return (keyed.join(firsts, "row", "left_semi").groupBy("row").agg(F.any_value("document").alias("document"))
            .select("document.*"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near-duplicates."""
    found = near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("row.id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("first_id").alias("component_id"))
