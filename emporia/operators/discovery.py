"""Finding the keys of a table and the columns that determine others.

The smallest keys and dependencies of some rows are worked out first.  Those are checked over the whole table, and rows that
contradict one join the others, until everything that holds for these rows holds for the table.  So few sets of
columns are checked in full, and each check shuffles a pair of checksums a row.  Sets with few groups of equal values
are checked in the same scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
#: One in so many groups of equal values is searched for contradictions before all are.
SLICES = 16
#: Groups with a contradiction that are looked at, for each set of columns and search.
GROUPS = 50
#: Sets of columns share a scan up to so many groups of equal values, or as many as the table has rows: a task keeps its groups in memory.
GROUPS_PER_SCAN = 250_000

Columns = frozenset


class Sample:
    """Some rows of a table, to rule out keys and dependencies."""

    def __init__(self, table: DataFrame, rows: int):
        self.table_rows = table.count()
        self.is_whole = self.table_rows <= rows
        # Rows that agree in a column rule out most, so for each column all rows of some of its values are taken.
        share = 1.0 if self.is_whole else rows / len(table.columns) / self.table_rows
        picked = [F.pmod(F.xxhash64(F.lit(i), c), F.lit(1 << 20)) < int(share * (1 << 20)) + 1 for i, c in enumerate(table.columns)]
        keep = picked[0]
        for choice in picked[1:]:
            keep |= choice
        self.names, self.found = table.columns, []
        self.add(table.filter(keep).limit(rows).collect())

    def add(self, rows: list[Row]) -> None:
        self.found += rows
        self.rows = len(self.found)
        self.codes = {}
        for i, name in enumerate(self.names):
            numbers: dict = {}
            values = ("nan" if row[i] != row[i] else (row[i],) for row in self.found)
            self.codes[name] = np.array([numbers.setdefault(v, len(numbers)) for v in values], np.int64)
        self.groups: dict[Columns, tuple[np.ndarray, int]] = {Columns(): (np.zeros(self.rows, np.int64), min(1, self.rows))}

    def group(self, columns: Columns) -> tuple[np.ndarray, int]:
        """The number of each row's group of equal values, and how many groups there are."""
        if columns not in self.groups:
            last = max(columns)
            coarse, _ = self.group(columns - {last})
            distinct, numbers = np.unique(coarse * (self.rows + 1) + self.codes[last], return_inverse=True)
            self.groups[columns] = (numbers, len(distinct))
        return self.groups[columns]

    def count(self, columns: Columns) -> int:
        return self.group(columns)[1]

    def facts(self) -> list[tuple[str, Columns, str | None]]:
        """All minimal keys and dependencies of these rows."""
        names = sorted(self.names)
        keys: list[Columns] = []
        determined: list[tuple[Columns, str]] = []
        for size in range(len(names) + 1):
            level = [s for s in map(Columns, combinations(names, size)) if not any(key <= s for key in keys)]
            new = {s for s in level if self.count(s) == self.count(Columns(names))}
            keys += [s for s in level if s in new]
            determined += [(s, c) for s in level if s not in new for c in names
                           if c not in s and not any(d <= s and c == e for d, e in determined) and self.count(s) == self.count(s | {c})]
        return [("key", key, None) for key in keys] + [("dependency", s, c) for s, c in determined]


def _checksum(table: DataFrame, columns: Columns, seed: int) -> Column:
    """Equal for equal values; NULL is a value."""
    kinds = dict(table.dtypes)
    # Adding zero turns -0.0 into 0.0.
    values = [(F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c), F.col(c).isNull()) for c in sorted(columns)]
    return F.xxhash64(F.lit(seed), *[part for value in values for part in value])


def _batches(sets: Iterable[Columns], sample: Sample, slices: int) -> list[list[Columns]]:
    """The sets of columns to search in one scan each, by how many groups the sample suggests."""
    room = max(sample.table_rows, GROUPS_PER_SCAN)
    batches, taken = [], room
    for s in sorted(sets, key=sample.count):
        groups = sample.table_rows * sample.count(s) / max(1, sample.rows) / slices
        if taken + groups > room:
            batches.append([])
            taken = 0
        batches[-1].append(s)
        taken += groups
    return batches


def _groups(table: DataFrame, claims: dict[Columns, Columns], seed: int, **more: Columns) -> DataFrame:
    """For each row and set of columns: the set's place, and checksums of its values and of those that it is said to determine.

    ``more`` names checksums of further columns.  The table is scanned once.
    """
    sums = table.select(*[_checksum(table, Columns([c]), seed).alias(c) for c in table.columns])
    found = [F.struct(F.lit(i).alias("place"), *[F.xxhash64(F.lit(seed), *sorted(columns)).alias(name)
                                                 for name, columns in {"group": s, "value": determined, **more}.items()])
             for i, (s, determined) in enumerate(claims.items())]
    return sums.select(F.inline(F.array(*found))) if len(found) > 1 else sums.select(found[0].alias("found")).select("found.*")


def _contradictions(table: DataFrame, claims: dict[Columns, Columns], seed: int, slices: int) -> tuple[set[Columns], list[Row]]:
    """Search one in ``slices`` groups for rows that agree in a set of columns, but not in those it is said to determine.

    Returns the sets with such groups, and for some of these groups two rows that differ.
    """
    differing = (_groups(table, claims, seed).filter(F.pmod("group", F.lit(slices)) == 0)
                 .groupBy("place", "group").agg(F.min("value").alias("low"), F.max("value").alias("high")).filter("low <> high"))
    # One group for each remainder, so that every set with a contradiction is among them.
    found = differing.groupBy("place", F.pmod("low", F.lit(GROUPS))).agg(F.min("group").alias("group")).collect()
    if not found:
        return set(), []
    places = {row.place for row in found}
    refuted = {s: determined for i, (s, determined) in enumerate(claims.items()) if i in places}
    whole = Columns(table.columns)
    chosen = (_groups(table, refuted, seed, row=whole).filter(F.col("group").isin([row.group for row in found])).groupBy("place", "group")
              .agg(F.min_by("row", "value").alias("low"), F.max_by("row", "value").alias("high")).collect())
    row_sum = F.xxhash64(F.lit(seed), *[_checksum(table, Columns([c]), seed) for c in sorted(whole)])
    return set(refuted), table.filter(row_sum.isin(list({row[i] for row in chosen for i in (2, 3)}))).distinct().collect()


def keys_and_dependencies(table: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[tuple[str, Columns, str | None]]:
    """All minimal keys (``key``, columns, None) and dependencies (``dependency``, columns, determined column).

    Exact repeats of a row count once.  A set that contains a key is not listed as determining anything.
    """
    sample, whole = Sample(table, sample_rows), Columns(table.columns)
    if sample.is_whole:
        return sample.facts()
    proven: set = set()
    seed, slices = 0, SLICES
    while True:
        facts = sample.facts()
        claims: dict[Columns, Columns] = {}
        for fact in facts:
            if fact not in proven:
                _, s, c = fact
                claims[s] = claims.get(s, Columns()) | (whole - s if c is None else {c})
        if not claims:
            return facts
        # Different values may share a checksum by chance, but not under every seed.
        seed += 1
        with ThreadPoolExecutor(max_workers=4) as pool:
            searches = [pool.submit(_contradictions, table, {s: claims[s] for s in batch}, seed, slices)
                        for batch in _batches(claims, sample, slices)]
        refuted = {s for search in searches for s in search.result()[0]}
        rows = [row for search in searches for row in search.result()[1]]
        if slices == 1:
            proven |= {fact for fact in facts if fact[1] in claims and fact[1] not in refuted}
        if rows:
            sample.add(rows)
        # What is left after a search of all groups differs too rarely for a part of them to show it.
        slices = slices if refuted else 1


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Keys and dependencies of several tables: table_name, kind, determinant (names joined by commas), dependent."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = dict(zip(tables, pool.map(lambda table: keys_and_dependencies(table, sample_rows), tables.values())))
    rows = [(name, kind, ",".join(sorted(columns)), column) for name, facts in found.items() for kind, columns, column in facts]
    return spark.createDataFrame(rows, "table_name string, kind string, determinant string, dependent string")
