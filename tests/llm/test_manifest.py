"""Manifest proofs against trees built in plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from emporia.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def proofs(nodes):
    """Root of a tree, and for each node the siblings on its way up."""
    paths, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Per row: leaf, subroot, root and the digest of the proof."""
    sources = sorted({r[1] for r in rows}, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {}
    for source in sources:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: ((r[0] is not None, r[0] or 0), leaf_of(r)))
        trees[source] = (members, *proofs([leaf_of(r) for r in members]))
    root, upper = proofs([trees[s][1] for s in sources])
    return sorted((leaf_of(r), subroot, root, sha(*path, *up)) for (members, subroot, paths), up in zip(trees.values(), upper)
                  for r, path in zip(members, paths))


def prove(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    named = docs.withColumn("leaf", manifest.leaf_digest(*manifest.COLUMNS)).withColumn("tree", F.lit("clash")).withColumn("path", F.lit(1))
    return manifest.build_manifest(named)


def check(spark, rows):
    found = manifest.prove(prove(spark, rows)).withColumn("folded", manifest.fold("leaf"))
    got = found.select("leaf", "subroot", "root", manifest.siblings_digest().alias("proof"), "folded").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


ODD = [(1, "a", "en", 3, "x\ny"), (2, "a", None, None, None), (2, "a", None, None, None), (None, None, "", 0, ""), (5, "é", "de", 1, "é" * 100_000),
       (-7, "a", "en", 3, "x\ny"), (4, "Z", "fr", 2, "\x00\n"), (3, "a", "en", 3, "-")]


@pytest.mark.parametrize("n", [1, 2, 4, 8])
def test_odd_rows(spark, n):
    check(spark, ODD[:n])


def test_source_larger_than_a_pack(spark):
    rows = [(i * 37 % 20_011, "big", "en", i, f"text {i % 5000}") for i in range(manifest.PACK_NODES * 2 + 5)]
    check(spark, rows + [(i, f"s{i % 11}", None, i, "t") for i in range(60)])


def test_requests_for_some_rows_and_altered_rows(spark):
    built = prove(spark, [(i, f"s{i % 4}", "en", 1, f"text {i}") for i in range(50)])
    some = manifest.prove(built, built.leaves.filter("request.doc_id IN (7, 8)")).withColumn("other", F.sha2(F.lit("other"), 256))
    got = some.select("doc_id", "root", manifest.fold("leaf").alias("same"), manifest.fold("other").alias("changed")).collect()
    assert sorted(r.doc_id for r in got) == [7, 8]
    assert all(r.same == r.root != r.changed for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.prove(manifest.build_manifest(docs)).count() == 0


def test_documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select(*manifest.COLUMNS).collect()
    got = manifest.verified_documents(spark, odd_dir).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected([tuple(r) for r in rows])
    changed = {leaf_of(r) for r in rows if r.text and "\n" in r.text and manifest_altered(r.doc_id)}
    assert {r.leaf for r in got if not r.verified} == changed


def manifest_altered(doc_id):
    from zlib import crc32
    return doc_id is not None and crc32(str(doc_id).encode()) % 2 == 0
