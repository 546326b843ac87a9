"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Every row is a leaf.  The leaves of a source, in the order of their ids, form a tree whose nodes are the
digests of up to three children each; the roots of the sources form one more tree in the same way.

* *Store.*  A record gives the children of a digest.  Records are stored in packs: a pack holds the
  records below one digest, eight levels deep, and is found by that digest.
* *Proofs.*  A request for a leaf starts at the root.  The digits of the leaf's rank, in base three,
  say which child to follow; the children that are not followed are collected.  Read from the leaf up, they are what
  it takes to compute the root from the leaf.

Requests below one node go down together, so a step of eight levels is one join in which every pack meets
one row, however many leaves a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.tables import read_table
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

FANOUT = 3
PACK_LEVELS = 8
#: Nodes at the lower end of a pack.
PACK_NODES = FANOUT ** PACK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<place: int, siblings: array<string>>>"
_PATH_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
_RECORDS = "array<struct<digest: string, children: array<string>>>"
_RECORDS_TYPE = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 over the values of a row, each written as its length in bytes, a colon and itself; ``-`` if NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _levels(nodes: int) -> int:
    """Levels that a pack puts above its lowest nodes, if its tree has ``nodes`` of them in all."""
    levels = 0
    while nodes > 1 and levels < PACK_LEVELS:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _number(entries: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, the rank of a row in its tree, and ``nodes``, the size of the tree.

    Rows are dealt out by ranges of (tree, order) and numbered within their range; ranges before it in the same tree
    give the start.  Rows that agree in all of the order are interchangeable, and may be split over ranges.
    """
    tied = entries.withColumn("tie", F.monotonically_increasing_id())
    keys = [tree, *order, "tie"]
    lined_up = cut_lineage(tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
                           .withColumn("at", F.monotonically_increasing_id())
                           .withColumn("range", F.shiftright("at", 33)))
    ranges = lined_up.groupBy(tree, "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(tree, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy(tree)).alias("nodes"))
    return (join_lookup(lined_up, starts, [tree, "range"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift"))


def _pack(entries: DataFrame) -> DataFrame:
    """Digests above the nodes (tree, place, nodes, digest): one row per pack, with its top digest and its records."""
    grouped = (entries.groupBy("tree", F.floor(F.col("place") / PACK_NODES).alias("place"))
               .agg(F.first("nodes").alias("nodes"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("entries"))
               .select("tree", "place", "nodes", F.col("entries.digest").alias("digests")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, packs = [], []
            for nodes, level in zip(batch.column(2).to_pylist(), batch.column(3)):
                level, records = level.as_py(), []
                for _ in range(_levels(nodes)):
                    runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
                    level = [digest(children) for children in runs]
                    records += [{"digest": d, "children": children} for d, children in zip(level, runs)]
                tops.append(level[0])
                packs.append(records)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tops, pa.string()), pa.array(packs, _RECORDS_TYPE)],
                names=["tree", "place", "nodes", "digest", "records"])

    return grouped.mapInArrow(run, f"tree string, place long, nodes long, digest string, records {_RECORDS}")


def _build(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The packs of all trees (digest, records), and the root of each tree (tree, digest)."""
    packs, roots = [], []
    while True:
        packed = cut_lineage(_pack(entries))
        packs.append(packed.select("digest", "records"))
        tops = packed.select("tree", "place", F.ceil(F.col("nodes") / PACK_NODES).alias("nodes"), "digest")
        roots.append(tops.filter("nodes = 1").select("tree", "digest"))
        entries = tops.filter("nodes > 1")
        if entries.isEmpty():
            return reduce(DataFrame.union, packs), reduce(DataFrame.union, roots)


def _descend(store: DataFrame, tops: DataFrame, wanted: DataFrame) -> DataFrame:
    """Follow requests from the top of their packs to the lowest nodes.

    ``tops`` has one row per pack: tree, pack, digest, nodes, roots, path.  ``wanted`` has tree, place and ``request``.
    Returns tree, place, request, digest, roots and ``path``, the children passed by, from the root down.
    """
    asked = (wanted.groupBy("tree", F.floor(F.col("place") / PACK_NODES).alias("pack"))
             .agg(F.collect_list(F.struct("place", "request")).alias("asked")))
    packs = (asked.join(tops, ["tree", "pack"]).join(store.dropDuplicates(["digest"]), "digest")
             .select("tree", "digest", "nodes", "roots", "path", "records", "asked"))
    request = wanted.schema["request"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, top, nodes, roots, path, records = (batch.column(c)[i].as_py() for c in range(6))
                asked = batch.column(6)[i].values
                children = {r["digest"]: r["children"] for r in records}
                places, found, paths = asked.field("place"), [], []
                for place in places.to_pylist():
                    node, passed = top, list(path)
                    for level in reversed(range(_levels(nodes))):
                        below, digit = children[node], place // FANOUT ** level % FANOUT
                        node = below[digit]
                        passed.append({"place": digit, "siblings": below[:digit] + below[digit + 1:]})
                    found.append(node)
                    paths.append(passed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(found), pa.string()), places, asked.field("request"),
                     pa.array(found, pa.string()), pa.array([roots] * len(found), pa.list_(pa.string())), pa.array(paths, _PATH_TYPE)],
                    names=["tree", "place", "request", "digest", "roots", "path"])

    return packs.mapInArrow(run, f"tree string, place long, request {request}, digest string, roots array<string>, path {_PATH}")


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the given rows with tree, place and nodes.

    ``sources`` has a row per source: its tree and size, the digest of its root, ``roots`` (that digest and the root of all) and
    the path to it.
    """

    store: DataFrame
    leaves: DataFrame
    sources: DataFrame


def build_manifest(rows: DataFrame, source: str = "source", order: tuple[str, ...] = ("doc_id",)) -> Manifest:
    """Build the manifest of rows that have their digest in ``leaf``.

    Leaves of a source follow each other by ``order``, NULL first, then by digest; sources by the bytes of their name,
    NULL first.  A source or table with one leaf has that leaf's digest as its root.  Repeated rows are leaves of
    their own.  An empty table has no root and no proofs.  Columns named subroot, root or path are left out.
    """
    columns = [c for c in rows.columns if c not in ("subroot", "root", "path")]  # which a proof adds
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    keyed = rows.select(F.struct(*columns).alias("request"), tree.alias("tree"), F.col("leaf").alias("digest"),
                        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)])
    leaves = cut_lineage(_number(keyed, "tree", [*(f"by_{i}" for i in range(len(order))), "digest"])
                         .select("tree", "place", "nodes", "digest", "request"))
    store, subroots = _build(leaves.select("tree", "place", "nodes", "digest"))
    sizes = leaves.groupBy("tree").agg(F.first("nodes").alias("size"))
    named = subroots.join(sizes, "tree").select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("name"), "size").alias("request"), "digest")
    upper = cut_lineage(_number(named.withColumn("name", F.col("request.name")), "tree", ["name"]).drop("name"))
    upper_store, root = _build(upper.select("tree", "place", "nodes", "digest"))
    tops = (root.join(upper.groupBy("tree").agg(F.first("nodes").alias("size")), "tree")
            .withColumn("roots", F.array("digest")).withColumn("path", F.array().cast(_PATH)))
    sources = (_follow(upper_store, tops, upper)
               .select(F.col("request.name").alias("tree"), F.col("request.size").alias("size"), "digest",
                       F.concat(F.array("digest"), "roots").alias("roots"), "path"))
    return Manifest(store, leaves, cut_lineage(sources))


def _follow(store: DataFrame, roots: DataFrame, wanted: DataFrame) -> DataFrame:
    """Descend from the roots (tree, size, digest, roots, path) to ``wanted`` (tree, place, nodes, request), pack by pack."""
    largest = roots.agg(F.max("size")).first()[0] or 1
    steps = 0
    while PACK_NODES ** (steps + 1) < largest:
        steps += 1
    reached = None
    for step in range(steps, -1, -1):
        below = PACK_NODES ** step
        # Trees that are no higher start here, at their root.
        starts = F.col("size") <= below * PACK_NODES
        tops = roots.filter(starts if step == 0 else starts & (F.col("size") > below))
        tops = tops.select("tree", F.lit(0).cast("long").alias("pack"), "digest", F.ceil(F.col("size") / below).alias("nodes"), "roots", "path")
        if reached is not None:
            sizes = roots.select("tree", F.ceil(F.col("size") / below).alias("nodes"))
            tops = tops.union(join_lookup(reached, sizes, "tree").select("tree", F.col("place").alias("pack"), "digest", "nodes", "roots", "path"))
        if step:
            asked = (wanted.filter(F.col("nodes") > below)
                     .select("tree", F.floor(F.col("place") / below).alias("place"), F.lit(True).alias("request")).distinct())
            reached = cut_lineage(_descend(store, tops, asked))
    return _descend(store, tops, wanted.select("tree", "place", "request"))


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Proofs of all leaves, or of ``requests``, which are rows of ``manifest.leaves``.

    Returns the columns of the rows with subroot, root and ``path``: from the leaf up, the place of a node among
    its siblings and their digests.
    """
    found = _follow(manifest.store, manifest.sources, manifest.leaves if requests is None else requests)
    return found.select("request.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), F.reverse("path").alias("path"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step.siblings, F.lit(1), step.place)
        after = F.slice(step.siblings, step.place + 1, F.size(step.siblings))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(F.col(path), F.col(leaf), parent)


def siblings_digest(path: str = "path") -> Column:
    """SHA-256 over all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.col(path).siblings), ""), 256)


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document, and check copies of which every second one has lost its line breaks."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    docs = read_table(spark, source_dir, "documents").select(*COLUMNS)
    rows = docs.select("doc_id", "source", leaf_digest(*COLUMNS).alias("leaf"),
                       leaf_digest(*COLUMNS[:-1], F.coalesce(altered, "text")).alias("delivered"))
    return (prove(build_manifest(rows)).withColumn("folded_root", fold("delivered"))
            .select("doc_id", "leaf", "subroot", "root", siblings_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
