"""Keys and dependencies against trying every set of columns on all rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from emporia.operators import discovery
from emporia.sources import raw, schemas


def expected(rows, names):
    rows = {tuple("nan" if v != v else v for v in row) for row in rows}
    places = {name: i for i, name in enumerate(names)}
    sets = [frozenset(c) for n in range(len(names) + 1) for c in combinations(sorted(names), n)]
    groups = {s: len({tuple(row[places[c]] for c in sorted(s)) for row in rows}) for s in sets}
    keys = [s for s in sets if groups[s] == len(rows)]
    keys = {s for s in keys if not any(k < s for k in keys)}
    pairs = {(s, c) for s in sets for c in names if c not in s and groups[s] == groups[s | {c}] and not any(k <= s for k in keys)}
    return {("key", k, None) for k in keys} | {("dependency", s, c) for s, c in pairs if not any((t, c) in pairs for t in sets if t < s)}


@pytest.mark.parametrize("sample_rows", [3, 10_000])
def test_made_up_tables(spark, sample_rows):
    rng = random.Random(4)
    rows = [(a := rng.randrange(6), b := rng.randrange(5), a % 3, a * b, "x", rng.choice([0.0, -0.0, None, float("nan")])) for _ in range(60)]
    kind = "e int, b int, d int, c int, a string, f double"
    for some in (rows, rows[:1] * 2, [], rows[:3]):
        table = spark.createDataFrame(some, kind)
        found = discovery.keys_and_dependencies(table, sample_rows)
        assert len(found) == len(set(found)) and set(found) == expected(some, table.columns)


def test_raw_tables(spark, odd_dir):
    tables = raw.read_sources(spark, odd_dir, schemas.RAW_SOURCES)
    found = discovery.describe_tables(spark, tables, 500).collect()
    for name, table in tables.items():
        got = {(r.kind, frozenset(filter(None, r.determinant.split(","))), r.dependent) for r in found if r.table_name == name}
        assert got == expected([tuple(r) for r in table.collect()], table.columns), name


def test_few_sets_are_checked_in_full(spark, monkeypatch):
    """Only what holds for the rows seen so far is checked, though one row in the table contradicts much of it."""
    checked, search = [], discovery._contradictions

    def counted(table, claims, seed, slices):
        checked.extend(claims if slices == 1 else ())
        return search(table, claims, seed, slices)

    monkeypatch.setattr(discovery, "_contradictions", counted)
    rows = [(i, i // 2, i % 7, i // 2 % 11, i // 2 % 13) for i in range(2000)] + [(2000, 3, 1, 9, 9)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    found = discovery.keys_and_dependencies(table, 200)
    assert set(found) == expected(rows, table.columns) and len(found) == len(set(found))
    assert len(checked) <= 2 * len(found)


def test_sets_of_columns_share_scans(spark):
    """The table is read a few times, not once for each set of columns, and only to be counted and fetched if it fits in the sample."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = [(i, i // 2, i // 3 % 50, i % 7 or None, i // 2 % 11, i // 2 % 13) for i in range(3000)]
    table = spark.createDataFrame([*rows, *rows[:100]], "a int, b int, c int, d int, e int, f int")
    table = table.mapInArrow(counted, table.schema)
    for sample_rows, most in ((300, 8), (5000, 2)):
        before = reads.value
        assert set(discovery.keys_and_dependencies(table, sample_rows)) == expected(rows, table.columns)
        assert reads.value - before <= most * 3100
