"""A small hand-made marketplace used by the golden tests.

All ids, names and amounts are made up for the tests.  The rows include the
awkward cases: padded and accented cities, blank categories, an unknown
customer, a missing product and seller, a purchase late on the last calendar
day, a lost status, zero and negative freight, blank payment type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.sources import schemas


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


ROWS = {
    "customers": [
        ("c1", "u1", "01037", "  Sao Paulo ", "SP"),
        ("c2", "u1", "01037", "sao paulo", "SP"),
        ("c3", "u2", "22790", "rio de janeiro", "RJ"),
    ],
    "geolocation": [
        ("01037", -23.54, -46.63, "São Paulo", "SP"),
        ("01037", -23.55, -46.64, "sao paulo", "SP"),
        ("01037", -23.56, -46.65, "sao  paulo", "SP"),
        ("06900", -23.83, -46.81, "embu-guaçu", "SP"),
        ("06900", -23.84, -46.82, "embu guacu", "SP"),
        ("16200", -21.29, -50.34, "birigüi", "SP"),
        ("22790", -23.01, -43.46, "rio de janeiro", "RJ"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", ts("2017-01-04 00:00:00"), 100.00, 10.00),
        ("o1", 2, "p1", "s1", ts("2017-01-04 00:00:00"), 100.00, 10.00),
        ("o2", 1, "p2", "s2", ts("2017-04-14 00:00:00"), 40.00, 0.00),
        ("o3", 1, "p3", "s1", ts("2020-02-03 00:00:00"), 250.00, 20.00),
        ("o4", 1, "p9", "s9", ts("2018-05-09 00:00:00"), 30.00, -1.00),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 3, 200.00),
        ("o1", 2, "voucher", 1, 20.00),
        ("o2", 1, "boleto", 1, 40.00),
        ("o3", 1, "credit_card", 0, 270.00),
        ("o4", 1, "", 1, 29.00),
        ("o5", 1, "voucher", 1, 0.00),
    ],
    "order_reviews": [
        ("r1", "o1", 5),
        ("r1", "o2", 4),
        ("r2", "o3", 1),
    ],
    "shop_orders": [
        ("o1", "c1", "delivered", ts("2017-01-01 23:59:00"), ts("2017-01-02 08:00:00"), ts("2017-01-03 09:00:00"),
         ts("2017-01-05 00:01:00"), d("2017-01-10")),
        ("o2", "c2", "delivered", ts("2017-04-10 10:00:00"), ts("2017-04-12 10:00:00"), ts("2017-04-11 10:00:00"),
         ts("2017-04-20 10:00:00"), d("2017-04-18")),
        ("o3", "c3", "shipped", ts("2018-12-31 00:00:00"), ts("2018-12-31 00:00:01"), None, None, d("2019-01-15")),
        ("o4", "c9", "lost", ts("2018-05-05 12:00:00"), ts("2018-05-05 11:00:00"), ts("2018-05-08 00:00:00"),
         ts("2018-05-07 00:00:00"), d("2018-05-05")),
        ("o5", "c3", None, None, None, None, None, None),
    ],
    "products": [
        ("p1", "beleza_saude", 40, 300, 1, 500, 20, 10, 15),
        ("p2", "", None, None, None, 0, None, None, None),
        ("p3", "sem_traducao", 35, 120, 2, 900, 30, 20, 20),
    ],
    "sellers": [
        ("s1", "01037", "sao paulo", "SP"),
        ("s2", "22790", "00000000", "RJ"),
    ],
    "category_translation": [
        ("beleza_saude", "health_beauty"),
    ],
}


def frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, schemas.ALL_SOURCES[name]) for name, rows in ROWS.items()}


def write_folder(spark: SparkSession, folder: str) -> str:
    """Write the golden tables as a source folder of Parquet files."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
