"""Geography jobs: ZIP centroids, enrichment, shipping distance, city canonicalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import text
from emporia.operators.components import connected_components
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

EARTH_RADIUS_KM = 6371.0


def centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per exact ZIP text, over every row (repeats included).

    A ZIP holding a tenth of all rows is no problem: means are partial
    aggregates computed map-side before the shuffle.
    """
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Rows, mean coordinates and distinct normalized city names per ZIP prefix.

    Rows are first reduced to one row per (ZIP, raw city) with partial sums,
    so the regular expressions of city normalization run once per distinct
    spelling of a ZIP rather than once per row.
    """
    per_spelling = geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("geolocation_lat").alias("slat"), F.sum("geolocation_lng").alias("slng"))
    return per_spelling.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("slat") / F.sum("n")).cast("double").alias("lat"),
        (F.sum("slng") / F.sum("n")).cast("double").alias("lng"),
        F.count_distinct(text.normalize_city("geolocation_city")).cast("bigint").alias("cities"),
    )


def customer_geo_enrichment(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer with the centroid of exactly its ZIP text (NULL when none)."""
    cents = centroids(geolocation).withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
    # One ZIP may hold a large share of the customers.
    return join_lookup(customers.select("customer_id", "customer_zip_code_prefix"), cents, "customer_zip_code_prefix", "left").select("customer_id", "customer_zip_code_prefix", "lat", "lng")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def seller_customer_distance(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame,
                             geolocation: DataFrame) -> DataFrame:
    """Mean seller-to-customer distance per (seller_state, customer_state).

    The centroid table (one row per ZIP) is computed once and joined on both
    ends.  Items are reduced to one row per order and seller before they are
    looked up.
    """
    cents = centroids(geolocation)
    seller_pos = sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("z")).join(
        cents.select(F.col("geolocation_zip_code_prefix").alias("z"), F.col("lat").alias("s_lat"),
                     F.col("lng").alias("s_lng")), "z").drop("z")
    cust_pos = customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("z")).join(
        cents.select(F.col("geolocation_zip_code_prefix").alias("z"), F.col("lat").alias("c_lat"),
                     F.col("lng").alias("c_lng")), "z").drop("z")
    order_pos = orders.select("order_id", "customer_id").join(cust_pos, "customer_id").drop("customer_id")
    parcels = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    joined = join_lookup(parcels.join(order_pos, "order_id"), seller_pos, "seller_id")
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return joined.groupBy("seller_state", "customer_state").agg(
        F.sum("n").cast("bigint").alias("items"),
        # Without a distance, an item counts but has no part in the mean.
        F.try_divide(F.sum(dist * F.col("n")), F.sum(F.when(dist.isNotNull(), F.col("n")))).alias("avg_distance_km"),
    )


def city_name_canonicalization(geolocation: DataFrame) -> DataFrame:
    """One canonical city per group of spellings that share ZIP prefixes within a state.

    A name is (state, normalized city).  Names are linked through shared
    (state, ZIP) pairs; instead of linking every pair of names in a ZIP, each
    name in a ZIP links to the smallest name of that ZIP (a star), which has
    the same components.  The canonical name of a component is its name with
    the most rows, ties by smallest text.
    """
    # One row per (state, ZIP, raw spelling) with its row count: repeats
    # collapse map-side, and normalization runs once per distinct spelling.
    spellings_per_zip = (geolocation
                         .filter(F.col("geolocation_state").isNotNull() & F.col("geolocation_city").isNotNull()
                                 & F.col("geolocation_zip_code_prefix").isNotNull())
                         .groupBy(F.col("geolocation_state").alias("state"),
                                  F.col("geolocation_zip_code_prefix").alias("zip"),
                                  F.col("geolocation_city").alias("raw_city"))
                         .agg(F.count(F.lit(1)).alias("n")))
    # Key each name as state + U+0001 + city so one string orders names within a state.
    sep = F.lit("\u0001")
    # Materialized once: both the graph and the final lookup read it.
    named = cut_lineage(spellings_per_zip.withColumn("name", F.concat("state", sep, text.normalize_city("raw_city"))))
    per_name_zip = named.groupBy("state", "zip", "name").agg(F.sum("n").alias("n"))
    star_center = per_name_zip.groupBy("state", "zip").agg(F.min("name").alias("center"))
    edges = per_name_zip.join(star_center, ["state", "zip"]).select(F.col("name").alias("src"), F.col("center").alias("dst"))
    labels = connected_components(edges)
    weight = per_name_zip.groupBy("name").agg(F.sum("n").alias("rows"))
    labelled = weight.join(labels.withColumnRenamed("node", "name"), "name")
    best = labelled.groupBy("component").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("name").alias("name"))).alias("best"))
    canonical = best.select("component", F.substring_index(F.col("best.name"), "\u0001", -1).alias("canonical_city"))
    name_canon = labelled.join(canonical, "component").select("name", "canonical_city")
    spellings = named.select("state", "raw_city", "name").distinct()
    return spellings.join(name_canon, "name").select(
        F.col("state").alias("geolocation_state"), F.col("raw_city").alias("geolocation_city"), "canonical_city")
