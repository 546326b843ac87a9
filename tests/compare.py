"""Helpers to compare Spark results with DuckDB SQL stating the expected result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

import emporia

SOURCE_TABLES = [
    "shop_orders", "order_items", "order_payments", "order_reviews", "customers",
    "sellers", "products", "geolocation", "category_translation",
]


def expected_sql() -> dict[str, str]:
    root = os.path.dirname(os.path.abspath(emporia.__file__))
    out = {}
    for path in sorted(glob.glob(os.path.join(root, "**", "sql", "*.sql"), recursive=True)):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _rough(row):
    """Sort key that does not depend on the last digits of doubles."""
    return tuple((0, "") if v is None else (1, f"{float(v):.5g}" if isinstance(v, (int, float, decimal.Decimal)) else str(v)) for v in row)


def _same(got, want) -> bool:
    """Doubles agree to nine digits; everything else, decimals and counts included, exactly."""
    if isinstance(got, float) and isinstance(want, (float, decimal.Decimal)):
        return math.isclose(got, float(want), rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(got) and math.isnan(want))
    if isinstance(got, decimal.Decimal) and isinstance(want, float):
        return got == round(decimal.Decimal(want), -got.as_tuple().exponent)
    if isinstance(got, dt.datetime) and isinstance(want, dt.datetime):
        return got.replace(tzinfo=None) == want.replace(tzinfo=None)
    return got == want


def assert_same(spark_df, source_dir: str, sql: str):
    names, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = sorted((tuple(r) for r in spark_df.collect()), key=_rough)
    want = sorted(expected, key=_rough)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
