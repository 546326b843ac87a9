"""Repaired cities against plain Python, and ZIP prefixes that only look like numbers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emporia.functions import text
from emporia.operators import cleaning, loading, places, quality, warehouse
from emporia.plans import jobs
from emporia.sources import raw


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def expected_misspelt(counts):
    found = []
    for (state, city), n in counts.items():
        near = [(distance(city, c), -m, c) for (s, c), m in counts.items() if s == state and m >= 10 * n and abs(len(c) - len(city)) <= 2]
        near = [x for x in near if 0 < x[0] <= min(2, len(city) // 5)]
        if near:
            d, m, likely = min(near)
            found.append((state, city, n, likely, -m, d))
    return sorted(found)


def test_misspelt_names_equal_all_pairs(spark):
    names = ["santos", "santo", "santso", "santoss", "campinas", "campinsa", "capinass", "rio", "rioo", "sao paulo", "sao paolo", "saopaulo", "são paulo",
             "aaaaaaaaaa", "aaaaaaaaaaaa", "aaaaaaaabb", "porto alegre", "porto alegr", "prto alegr", "portoalegre"]
    counts = {(state, name): 10 ** ((i * 7 + len(state)) % 4) for state in ("A", "BB") for i, name in enumerate(names)}
    frame = spark.createDataFrame([(*k, n) for k, n in counts.items()], "state string, city string, city_rows long")
    got = sorted(tuple(r) for r in places.misspelt_cities(frame).collect())
    assert got == expected_misspelt(counts) and got


def test_misspelt_names_of_a_sample(spark, sample_dir, odd_dir):
    for folder in (sample_dir, odd_dir):
        tables = raw.read_sources(spark, folder, ["customers", "sellers", "geolocation"])
        counts = Counter()
        for name, prefix in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation")):
            rows = tables[name].select(F.upper(F.trim(f"{prefix}_state")), text.normalize_city(f"{prefix}_city")).collect()
            counts.update((s, c) for s, c in rows if s and s.strip() and c and c.strip())
        assert sorted(tuple(r) for r in jobs.misspelt_cities(spark, folder).collect()) == expected_misspelt(counts)


def expected_repair(sellers, geolocation):
    """``sellers``: id, ZIP, city, cleaned city; ``geolocation``: ZIP, cleaned city."""
    def number(value):
        value = (value or "").strip(" ")
        return int(value) if value.isascii() and value.isdigit() else None

    by_zip = defaultdict(Counter)
    for code, city in geolocation:
        if number(code) is not None and city and city.strip():
            by_zip[number(code)][city] += 1
    known = {city for _, city in geolocation if city and city.strip()}
    best = {code: min(cities, key=lambda c: (-cities[c], c)) for code, cities in by_zip.items()}
    out = []
    for seller, code, city, clean in sellers:
        code, source = number(code), None
        if code in best and (not clean or not clean.strip() or clean not in known):
            city, source = best[code], code
        elif code is not None and code not in best and best and not any(c.isalpha() for c in city or ""):
            source = min(best, key=lambda z: (abs(z - code), z))
            city = best[source]
        out.append((seller, city, source))
    return sorted(out, key=str)


@pytest.mark.parametrize("which", ["made_up", "sample", "odd"])
def test_repaired_seller_cities(spark, sample_dir, odd_dir, which):
    if which == "made_up":
        sellers = spark.createDataFrame(
            [("a", "01000", "04000"), ("b", "1", None), ("c", "05001", "05001"), ("d", "90000", " "), ("e", None, "7"), ("f", "01000", "nowhere"),
             ("g", "5002", "nowhere"), ("h", "2x", "1"), ("i", "01000\n", "1"), ("j", "03000", "12"), ("k", " 1000 ", "SANTOS")],
            "seller_id string, seller_zip_code_prefix string, seller_city string").withColumn("seller_state", F.lit("S"))
        geolocation = spark.createDataFrame([("01000", "São Paulo"), ("1000", "sao paulo"), ("01000", "santos"), ("05000", "santos"), ("05000", "recife"),
                                             ("05001", "  "), ("00999", None), ("abc", "elsewhere")],
                                            "geolocation_zip_code_prefix string, geolocation_city string")
    else:
        sellers, geolocation = raw.read_sources(spark, sample_dir if which == "sample" else odd_dir, ["sellers", "geolocation"]).values()
    cleaned = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", text.normalize_city("seller_city")).collect()
    coordinates = geolocation.select("geolocation_zip_code_prefix", text.normalize_city("geolocation_city")).collect()
    repaired = places.repair_seller_cities(sellers, geolocation)
    assert repaired.columns == [*sellers.columns, "source_zip"]
    got = sorted([(r.seller_id, r.seller_city, r.source_zip) for r in repaired.collect()], key=str)
    assert got == expected_repair([tuple(r) for r in cleaned], [tuple(r) for r in coordinates])
    again = places.repair_seller_cities(repaired.drop("source_zip"), geolocation)
    assert again.filter("source_zip IS NOT NULL").count() == 0
    if which != "odd":  # a correction list holds a seller once
        corrected = cleaning.stage_sellers(sellers, places.seller_corrections(repaired))
        assert sorted(map(str, corrected.collect())) == sorted(map(str, repaired.drop("source_zip").collect()))


def test_line_breaks_are_not_digits(spark):
    zips = spark.createDataFrame([("03170",), ("03170\n",)], "geolocation_zip_code_prefix string")
    assert [r[0] for r in quality.lookup_zip(zips, 3170).collect()] == ["03170"]
    customers = spark.createDataFrame([("c", "p", "03170\n", "city", "SP")], "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix string, customer_city string, customer_state string")
    with pytest.raises(warehouse.LoadError):
        warehouse.dim_customers(customers)
    assert loading.convert("dim_customers", customers).first().customer_zip_code_prefix is None


def test_coordinates_are_read_once(spark, tmp_path):
    """The cities of the ZIP prefixes are worked out ahead, however often the repair looks them up."""
    path = str(tmp_path / "geolocation")
    rows = [("01001", " São Paulo"), ("01001", "sao paulo"), ("01001", "osasco"), ("01001", "osasco "), ("01001", "SAO PAULO"), ("02002", None)]
    spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_city string").write.parquet(path)
    sellers = spark.createDataFrame([("s1", "01001", "4482255"), ("s2", "01001", "Osasco")], "seller_id string, seller_zip_code_prefix string, seller_city string")
    repaired = places.repair_seller_cities(sellers, spark.read.parquet(path))
    assert not repaired.inputFiles()
    assert {(r.seller_id, r.seller_city) for r in repaired.collect()} == {("s1", "sao paulo"), ("s2", "Osasco")}
