"""Repairing city names: seller cities from the coordinates table, and misspelt names from frequent ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import text
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

#: How much more frequent the right spelling is, and how much of a name may be wrong.
FREQUENT, MOST_EDITS, LETTERS_PER_EDIT = 10, 2, 5
#: ZIP prefixes are looked up next to each other in blocks of so many numbers.
ZIP_BLOCK = 1000


def known_cities(geolocation: DataFrame) -> DataFrame:
    """The most frequent city of each ZIP prefix (``zip``, ``city``); of equals the smallest text."""
    # Each spelling is cleaned once, not once a row.
    spelt = geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_city").agg(F.count(F.lit(1)).alias("n"))
    named = (spelt.select(text.digits("geolocation_zip_code_prefix").alias("zip"), text.normalize_city("geolocation_city").alias("city"), "n")
             .filter(~text.is_blank("city")))
    counts = named.groupBy("zip", "city").agg((-F.sum("n")).alias("less"))
    return counts.groupBy("zip").agg(F.min(F.struct("less", "city")).alias("best"), F.collect_set("city").alias("cities")).select(
        "zip", F.col("best.city").alias("city"), "cities")


def _nearest(zips: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``zip`` the nearest one in ``known`` (``nearest``), the smaller of two.

    The ZIPs on either side are found within blocks of numbers; the first and last known ZIP of each block, one row per
    block, lead over empty blocks.
    """
    block = F.floor(F.col("zip") / ZIP_BLOCK).alias("block")
    both = zips.select("zip", block, F.lit(None).cast("bigint").alias("known")).union(known.select("zip", block, F.col("zip").alias("known")))
    edges = both.groupBy("block").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    blocks = Window.orderBy("block")  # one row per block of ZIP prefixes
    sides = edges.select("block", F.max("last").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.min("first").over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    inside = Window.partitionBy("block").orderBy("zip")
    found = (both.withColumn("lower", F.max("known").over(inside.rangeBetween(Window.unboundedPreceding, 0)))
             .withColumn("upper", F.min("known").over(inside.rangeBetween(0, Window.unboundedFollowing)))
             .filter("known IS NULL").join(sides, "block")
             .withColumns({"lower": F.coalesce("lower", "before"), "upper": F.coalesce("upper", "after")}))
    lower_is_nearer = F.col("upper").isNull() | (F.col("zip") - F.col("lower") <= F.col("upper") - F.col("zip"))
    return found.select("zip", F.when(lower_is_nearer, F.col("lower")).otherwise(F.col("upper")).alias("nearest"))


def repair_seller_cities(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers with cities that name no place replaced by the city of their ZIP prefix.

    If the coordinates have cities for the seller's ZIP, a city that is blank or known nowhere becomes the most frequent of them.
    If they have none, a city without any letter becomes that of the nearest ZIP that has one.  ``source_zip``
    is the ZIP that gave the new city.  Everything else stays as stored.
    """
    known = cut_lineage(known_cities(geolocation))  # used several times below
    names = known.select(F.explode("cities").alias("clean")).distinct().withColumn("is_known", F.lit(True))
    cities = known.select("zip", "city")
    keyed = (sellers.withColumns({"zip": text.digits("seller_zip_code_prefix"), "clean": text.normalize_city("seller_city")}))
    judged = join_lookup(join_lookup(keyed, names, "clean", "left"), cities.withColumnRenamed("city", "own"), "zip", "left")
    wordless = F.col("seller_city").isNull() | ~F.col("seller_city").rlike(r"\p{L}")
    judged = judged.withColumn("lost", F.col("own").isNull() & F.col("zip").isNotNull() & wordless)
    nearest = _nearest(judged.filter("lost").select("zip").distinct(), cities).join(
        cities.select(F.col("zip").alias("nearest"), F.col("city").alias("near")), "nearest")
    unknown = F.col("own").isNotNull() & (F.col("is_known").isNull() | text.is_blank("clean"))
    new = F.when(unknown, F.col("own")).when(F.col("lost"), F.col("near"))
    return join_lookup(judged, nearest, "zip", "left").select(
        *[F.coalesce(new, "seller_city").alias(c) if c == "seller_city" else F.col(c) for c in sellers.columns],
        F.when(unknown, F.col("zip")).when(F.col("lost"), F.col("nearest")).alias("source_zip"))


def seller_corrections(repaired: DataFrame) -> DataFrame:
    """The changed rows of ``repair_seller_cities`` as a correction list: seller_id and new city."""
    return repaired.filter("source_zip IS NOT NULL").select("seller_id", "seller_city").distinct()


def city_counts(*places: tuple[DataFrame, str, str]) -> DataFrame:
    """Rows per state and cleaned city (state, city, city_rows) over tables with their columns of states and cities."""
    named = [frame.groupBy(F.upper(F.trim(state)).alias("state"), text.normalize_city(city).alias("city"))
             .agg(F.count(F.lit(1)).alias("n")) for frame, state, city in places]
    return (reduce(DataFrame.union, named).filter(~text.is_blank("state") & ~text.is_blank("city"))
            .groupBy("state", "city").agg(F.sum("n").alias("city_rows")))


def _without_one(names: Column) -> Column:
    """All that is left of the names without one of their characters."""
    return F.flatten(F.transform(names, lambda name: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))))


def misspelt_cities(counts: DataFrame) -> DataFrame:
    """Rare names (state, city, city_rows) with the frequent name of their state that they most likely stand for.

    A misspelling has at most two wrong letters, and one in five at most; the right name has ten times as many rows.  Names
    so near to each other become equal if at most as many letters are taken out of either, so names are joined
    by what is left of them, and only names that meet are compared.
    """
    edits = F.least(F.lit(MOST_EDITS), F.floor(F.length("city") / LETTERS_PER_EDIT)).cast("int")
    once = _without_one(F.array("city"))
    # A right name may be longer than the rare one by the edits, and so may need one edit more than its own length allows.
    depth = F.least(F.lit(MOST_EDITS), F.floor((F.length("city") + MOST_EDITS) / LETTERS_PER_EDIT))
    left = F.concat(F.array("city"), F.when(depth >= 1, once).otherwise(F.array()), F.when(depth >= 2, _without_one(F.array_distinct(once))).otherwise(F.array()))
    keyed = counts.withColumn("key", F.explode(F.array_distinct(F.transform(left, lambda part: F.xxhash64("state", part)))))
    rare = keyed.filter(edits > 0).select("key", "state", "city", "city_rows", edits.alias("edits"))
    other = keyed.select("key", F.col("state").alias("other_state"), F.col("city").alias("likely_city"), F.col("city_rows").alias("likely_rows"))
    near = (rare.join(other, "key").filter((F.col("state") == F.col("other_state")) & (F.col("likely_rows") >= FREQUENT * F.col("city_rows")))
            .drop("key", "other_state").distinct()
            .withColumn("distance", F.levenshtein("city", "likely_city")).filter(F.col("distance").between(1, F.col("edits"))))
    best = F.min(F.struct("distance", (-F.col("likely_rows")).alias("less"), "likely_city")).alias("best")
    return near.groupBy("state", "city", "city_rows").agg(best).select(
        "state", "city", "city_rows", "best.likely_city", (-F.col("best.less")).alias("likely_rows"), "best.distance")
