"""CSV import, type standardization and de-duplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporia.operators import cleaning
from emporia.sources import raw, schemas

def test_csv_import_by_header(spark, tmp_path):
    # Made-up rows: BOM, reordered and extra columns, a quoted line break,
    # an empty field and no final newline.
    body = ('﻿seller_city,extra,seller_id,seller_state,seller_zip_code_prefix\n'
            '"sao\npaulo",x,s1,SP,01037\n'
            ',y,s2,RJ,22790')
    path = tmp_path / "sellers.csv"
    path.write_text(body, encoding="utf-8")
    df = raw.read_csv_source(spark, str(path), "sellers")
    assert df.columns == [f.name for f in schemas.SELLERS.fields]
    rows = {r.seller_id: r for r in df.collect()}
    assert rows["s1"].seller_city == "sao\npaulo" and rows["s1"].seller_zip_code_prefix == "01037"
    assert rows["s2"].seller_city is None

def test_standardize_round_trip_and_bad_text(spark, sample_dir):
    src = raw.read_source(spark, sample_dir, "shop_orders")
    as_text = src.select(*[F.col(c).cast("string").alias(c) for c in src.columns])
    back = cleaning.standardize_types(as_text, schemas.ORDERS)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    bad = spark.createDataFrame([("o", "1.5", "credit_card", " 3 ", "abc")],
                                "order_id string, payment_sequential string, payment_type string, "
                                "payment_installments string, payment_value string")
    row = cleaning.standardize_types(bad, schemas.ORDER_PAYMENTS).first()
    assert (row.payment_sequential, row.payment_installments, row.payment_value) == (None, 3, None)
    report = {r.column_name: r.unparseable for r in
              cleaning.standardize_report({"order_payments": bad}, schemas.ALL_SOURCES).collect()}
    assert report["payment_sequential"] == 1 and report["payment_value"] == 1 and report["payment_installments"] == 0

def test_deduplicate_keeps_one_copy(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "A")], "x int, y string")
    assert sorted(map(tuple, cleaning.deduplicate(df).collect()), key=str) == sorted(
        [(1, None), (1, "a"), (2, "A")], key=str)

def test_text_audits_accept_text_columns(spark):
    from emporia.operators import quality
    items = spark.createDataFrame([("o", "1", "p", "s", "not a date", "abc", "-1"),
                                   ("o", "2", "p", "s", "2017-01-01 00:00:00", "5", "0")],
                                  "order_id string, order_item_id string, product_id string, seller_id string, "
                                  "shipping_limit_date string, price string, freight_value string")
    assert tuple(quality.audit_order_items(items).first()) == (1, 1, 1)


def test_column_list_cleanings_and_layer_snapshot(spark, tmp_path):
    from emporia.plans.layers import read_layer_table, snapshot_layer

    # Made-up names with padding, accents and punctuation.
    df = spark.createDataFrame([("  São Paulo ", "Olho d'Água"), (None, "4º Centenário")], "a string, b string")
    std = cleaning.standardize_text(df, ["a", "b"]).collect()
    assert std[0].a == "são paulo" and std[1].a is None
    folded = cleaning.fold_accent_columns(df, "b").collect()
    assert folded[0].b == "olho d'agua"
    norm = cleaning.normalize_city_columns(df, ["a", "b"]).collect()
    assert (norm[0].a, norm[0].b, norm[1].b) == ("sao paulo", "olho d agua", "centenario")
    stripped = cleaning.strip_special_columns(df, "b").collect()
    assert stripped[0].b == "Olho dgua" and stripped[1].b == "4 Centenrio"
    written = snapshot_layer(spark, {"t": df}, str(tmp_path), "silver")
    assert written["t"].count() == 2
    assert read_layer_table(spark, str(tmp_path), "silver", "t").count() == 2


def test_writers_do_not_replace_existing_tables_unless_asked(spark, tmp_path):
    import pytest

    from emporia.sources import store

    df = spark.range(3)
    path = str(tmp_path / "t")
    store.write_table(df, path)
    with pytest.raises(Exception):
        store.write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    store.write_table(spark.range(5), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5
