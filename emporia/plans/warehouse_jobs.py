"""Whole-warehouse jobs: full refresh and incremental merge.

Both write a complete new version of the seven gold tables into a fresh
folder, check it (constraints and orphan keys), and only then publish it by
appending a marker row (see ``emporia.sources.store``).  Readers always see
the last published version, so a failed or interrupted run leaves the
previous warehouse in place, and a rerun publishes an identical one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import dates
from emporia.operators import dashboards, drill, places, warehouse
from emporia.operators.cleaning import stage_products
from emporia.operators.keys import add_surrogate_key
from emporia.plans.layers import counts_of, write_bronze, write_silver
from emporia.session import cut_lineage, workspace
from emporia.sources import schemas, store

DIMENSIONS = {
    "dim_customers": ("customers", "customer_id", "customer_key"),
    "dim_sellers": ("sellers", "seller_id", "seller_key"),
    "dim_products": ("products", "product_id", "product_key"),
}
FACTS = {
    "fact_orders": ("shop_orders", "order_key"),
    "fact_order_items": ("order_items", "order_item_key"),
    "fact_payments": ("order_payments", "payment_key"),
}


def gold_root(spark: SparkSession, source_dir: str, name: str = "gold") -> str:
    return f"{workspace(spark, source_dir)}/{name}"


def verify_gold(spark: SparkSession, gold: dict[str, DataFrame], quality_path: str) -> None:
    """Run both checks once, store their results, and raise ``LoadError`` on any violation.

    The stored results are small (one row per check), so reading them back
    to decide is cheap and the checks are not computed twice.
    """
    store.write_tables({f"{quality_path}/constraints": warehouse.gold_constraint_check(gold),
                        f"{quality_path}/orphans": warehouse.gold_orphan_keys(gold)}, mode="overwrite")
    bad = (spark.read.parquet(f"{quality_path}/constraints").filter(F.col("violations") > 0).collect()
           + spark.read.parquet(f"{quality_path}/orphans").filter(F.col("orphan_count") > 0).collect())
    if bad:
        raise warehouse.LoadError(f"gold checks failed: {bad}")


def _write_version(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    base = store.version_path(root, version)
    store.write_tables({f"{base}/{name}": df for name, df in tables.items()}, mode="overwrite")
    return {name: spark.read.parquet(f"{base}/{name}") for name in tables}


def require_all_rows(sources: dict[str, DataFrame], written: dict[str, DataFrame]) -> None:
    """Raise ``LoadError`` unless each written table has as many rows as what it was built from."""
    for name, source in sources.items():
        expected, found = source.count(), written[name].count()
        if expected != found:
            raise warehouse.LoadError(f"{name} has {found} rows, its source {expected}")


def build_and_publish(spark: SparkSession, root: str, staged: dict[str, DataFrame],
                      start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> str:
    """Build the seven tables from staged sources, check them and publish.

    Dimensions are checked before anything is written, written, and read back
    so that the facts look keys up in exactly the stored dimension rows.
    """
    version = store.new_version_id()
    # The three load checks are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        pending = {
            "dim_customers": pool.submit(warehouse.dim_customers, staged["customers"]),
            "dim_sellers": pool.submit(warehouse.dim_sellers, staged["sellers"]),
            "dim_products": pool.submit(warehouse.dim_products, staged["products"], staged=True),
        }
    dims = {name: future.result() for name, future in pending.items()}
    dims["dim_date"] = warehouse.dim_date(spark, start, end)
    stored = _write_version(spark, root, version, dims)
    facts = {
        "fact_orders": warehouse.fact_orders(staged["shop_orders"], stored["dim_customers"], start, end),
        "fact_order_items": warehouse.fact_order_items(staged["order_items"], stored["dim_products"],
                                                       stored["dim_sellers"], start, end),
        "fact_payments": warehouse.fact_payments(staged["order_payments"]),
    }
    stored.update(_write_version(spark, root, version, facts))
    require_all_rows({name: staged[source] for name, (source, *_) in {**DIMENSIONS, **FACTS}.items()}, stored)
    verify_gold(spark, stored, f"{store.version_path(root, version)}/_quality")
    store.publish(spark, root, version, note="full build")
    return version


def _refresh(spark: SparkSession, source_dir: str, bronze: dict[str, str], start, end, **staging) -> DataFrame:
    """Stage the bronze tables, build and publish gold; one row per gold table with its row count."""
    silver_paths, _ = write_silver(spark, source_dir, bronze, **staging)
    silver = {name: spark.read.parquet(p) for name, p in silver_paths.items()}
    root = gold_root(spark, source_dir)
    version = build_and_publish(spark, root, silver, start, end)
    base = store.version_path(root, version)
    return counts_of(spark, {name: f"{base}/{name}" for name in schemas.GOLD_TABLES})


def refresh_warehouse(spark: SparkSession, source_dir: str, start=dates.CALENDAR_START,
                      end=dates.CALENDAR_END) -> DataFrame:
    """Raw sources -> bronze -> silver -> checked gold, published together.

    Returns one row per gold table with its row count, read from the
    published version.
    """
    return _refresh(spark, source_dir, write_bronze(spark, source_dir), start, end)


def refresh_from_exports(spark: SparkSession, exports_dir: str, category_lookup: DataFrame | None = None, seller_corrections=None,
                         null_value: str | None = None, start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """The same from CSV exports (``<table>.csv``), whose columns are matched by header.

    ``category_lookup`` (raw and English names) puts English categories into the warehouse.  ``seller_corrections`` is a
    correction list of seller_id and city; by default it is derived from the exported coordinates, and an empty
    list corrects nothing.
    """
    bronze = write_bronze(spark, exports_dir, "csv", null_value)
    if seller_corrections is None:
        sellers, geolocation = (spark.read.parquet(bronze[name]) for name in ("sellers", "geolocation"))
        # The list is checked, then applied.
        seller_corrections = cut_lineage(places.seller_corrections(places.repair_seller_cities(sellers, geolocation)))
    return _refresh(spark, exports_dir, bronze, start, end, seller_corrections=seller_corrections, category_lookup=category_lookup)


SLICERS = {"years": (2017, 2018), "categories": ("others", "camping_trilha", "cozinha_panelas", "roupa_praia"),
           "states": ("AB", "CQ", "DV"), "statuses": ("delivered", "shipped")}


def _sliced_warehouse(spark: SparkSession, source_dir: str, years, categories, states, statuses) -> dict[str, DataFrame]:
    """Refresh the warehouse and slice its published tables."""
    refresh_warehouse(spark, source_dir)
    root = gold_root(spark, source_dir)
    gold = {name: store.read_current(spark, root, name) for name in schemas.GOLD_TABLES}
    sliced = warehouse.slice_gold(gold, years, categories, states, statuses, whole_orders=False)
    # Nine reports read the slice, so its keys are looked up once.
    sliced.update({name: cut_lineage(sliced[name]) for name in ("fact_order_items", "fact_payments")})
    return sliced


def warehouse_dashboards(spark: SparkSession, source_dir: str, years=SLICERS["years"], states=SLICERS["states"],
                         statuses=SLICERS["statuses"], categories=SLICERS["categories"]) -> DataFrame:
    """Refresh the warehouse, then answer both dashboards from its published tables under the given slicers.

    An empty slicer filters nothing.  With categories chosen, item figures
    cover the items of these categories, and order figures the orders that have one.
    """
    return dashboards.all_figures(_sliced_warehouse(spark, source_dir, years, categories, states, statuses))


def dashboard_drill_through(spark: SparkSession, source_dir: str, years=SLICERS["years"], states=SLICERS["states"],
                            statuses=SLICERS["statuses"], categories=SLICERS["categories"]) -> DataFrame:
    """The same for every quarter and every month on its own."""
    return drill.figures_by_period(_sliced_warehouse(spark, source_dir, years, categories, states, statuses))


# ------------------------------------------------------------------ incremental merge
#
# An incrementally loaded warehouse keeps each dimension as revisions and its
# facts as the rows that each load wrote.  Every load has its own version id:
#
#     <root>/incoming/<version>/<source>      the batch as it arrived, with fact keys
#     <root>/dims/<dim>/<version>             a dimension revision
#     <root>/facts/<fact>/load=<version>      fact rows added or replaced by the load
#     <root>/outdated/<fact>/<version>        (key, load) of all rows replaced so far
#     <root>/waiting/<fact>/<version>         source rows whose customer, product or seller is still missing
#     <root>/_parts                           what each version consists of
#     <root>/_published                       current version marker
#
# No file is ever overwritten, and readers see only what the current version
# lists, so a load that stops half-way leaves the warehouse as it was.

DIMENSION_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_date"]
# Fact -> the ids that it looks up: column, source of the dimension, dimension key.
LOOKUPS = {
    "fact_orders": [("customer_id", "customers", "customer_key")],
    "fact_order_items": [("product_id", "products", "product_key"), ("seller_id", "sellers", "seller_key")],
    "fact_payments": [],
}
_PARTS = "version string, kind string, name string, part string, place long"


def _parts(spark: SparkSession, root: str, kind: str) -> dict[str, list]:
    """Name -> parts of one kind in the current version, in order: a short list per table or batch."""
    version = store.current_version(spark, root)
    if version is None:
        return {}
    found: dict[str, list] = {}
    rows = spark.read.schema(_PARTS).parquet(f"{root}/_parts").filter((F.col("version") == version) & (F.col("kind") == kind))
    for row in rows.orderBy("place").collect():
        found.setdefault(row["name"], []).append(row)
    return found


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Batches that the current version holds, in the order of their loads."""
    rows = [r for batch in _parts(spark, root, "batch").values() for r in batch]
    return [r["name"] for r in sorted(rows, key=lambda r: r.place)]


def dimension_revisions(spark: SparkSession, root: str) -> dict[str, str]:
    """Dimension -> the load that wrote the revision used by the current version."""
    return {name: rows[0].part for name, rows in _parts(spark, root, "dim").items()}


def _stored_facts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current rows of a fact, with the ``load`` that wrote them."""
    key = FACTS[table][1]
    loads = [r.part for r in _parts(spark, root, "fact")[table]]
    rows = spark.read.option("basePath", f"{root}/facts/{table}").parquet(*[f"{root}/facts/{table}/load={v}" for v in loads])
    outdated = _parts(spark, root, "outdated").get(table)
    if outdated:
        rows = rows.join(spark.read.parquet(f"{root}/outdated/{table}/{outdated[0].part}"), [key, "load"], "left_anti")
    return rows


def read_gold_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the current version of an incrementally loaded warehouse."""
    if table in DIMENSION_TABLES:
        return spark.read.parquet(f"{root}/dims/{table}/{dimension_revisions(spark, root)[table]}")
    return _stored_facts(spark, root, table).drop("load")


def _upsert_dimension(current: DataFrame, incoming_dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Existing business ids keep their keys and take the incoming values; new ids get new keys."""
    attrs = [c for c in current.columns if c not in (key, business_key)]
    updated = (current.select(key, business_key).join(incoming_dim, business_key, "inner")
               .select(key, business_key, *attrs))
    untouched = current.join(incoming_dim.select(business_key), business_key, "left_anti").select(current.columns)
    fresh = incoming_dim.join(current.select(business_key), business_key, "left_anti")
    numbered = add_surrogate_key(fresh, key, base=current.agg(F.max(key)), from_files=False).select(current.columns)
    return untouched.unionByName(updated.select(current.columns)).unionByName(numbered)


def _write_and_read(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write path -> rows side by side, and read them back."""
    store.write_tables(tables)
    return {path: spark.read.parquet(path) for path in tables}


def load_first_batch(spark: SparkSession, root: str, batch_name: str, batch: dict[str, DataFrame],
                     start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> str:
    """Build a new incremental warehouse from one batch and publish it.

    A warehouse that is already under ``root`` stays in place until then; the
    new version sees only this batch's rows.
    """
    return _load(spark, root, batch_name, batch, start, end, onto_current=False)


def merge_batch(spark: SparkSession, root: str, batch_name: str, batch: dict[str, DataFrame],
                start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> str | None:
    """Merge one batch of raw rows into the published warehouse and publish the result.

    * Dimension rows are upserted by business id without renumbering.
    * An order that the warehouse holds takes the values that arrive and keeps its
      ``order_key``; other orders are added.
    * All item and payment rows are added, also for orders that have some already.
    * Facts that were waiting for a customer, product or seller get its key when it arrives.

    Of the facts loaded before, only the ids and keys of orders are read, and
    only new rows and changed dimensions are checked.  A batch already
    published is left alone, so merging it again changes nothing.
    """
    if batch_name in committed_batches(spark, root):
        return None
    return _load(spark, root, batch_name, batch, start, end, onto_current=True)


def _load(spark: SparkSession, root: str, batch_name: str, batch: dict[str, DataFrame], start, end,
          onto_current: bool) -> str:
    version = f"v{store.new_version_id()}"  # a letter keeps Spark from reading the folder's name as a number
    kinds = ("batch", "dim", "fact", "outdated", "waiting", "last_key")
    parts = {kind: _parts(spark, root, kind) if onto_current else {} for kind in kinds}
    arrived = {name: batch[name] if name in batch else spark.createDataFrame([], schema)
               for name, schema in schemas.RAW_SOURCES.items()}
    # A fixed copy in files: every later step reads the same rows in the same order.
    landed = _write_and_read(spark, {f"{root}/incoming/{version}/{name}": df for name, df in arrived.items()})
    staged = {name: landed[f"{root}/incoming/{version}/{name}"] for name in arrived}
    staged["products"] = stage_products(staged["products"])

    dims, changed = _load_dimensions(spark, root, version, staged, parts["dim"], start, end)
    rows, outdated = {}, {}
    for name, (source, key) in FACTS.items():
        rows[name], outdated[name] = _fact_sources(spark, root, name, staged, parts)
    facts = {
        "fact_orders": warehouse.fact_orders(rows["fact_orders"], dims["dim_customers"], start, end),
        "fact_order_items": warehouse.fact_order_items(rows["fact_order_items"], dims["dim_products"],
                                                       dims["dim_sellers"], start, end),
        "fact_payments": warehouse.fact_payments(rows["fact_payments"]),
    }
    written = _write_and_read(spark, {f"{root}/facts/{name}/load={version}": df for name, df in facts.items()})
    facts = dict(zip(facts, written.values()))
    require_all_rows(rows, facts)
    _verify_load(spark, {name: dims[name] for name in changed}, dims, facts, f"{store.version_path(root, version)}/_quality")

    entries = [("batch", r["name"], r.part, r.place) for b in parts["batch"].values() for r in b]
    entries.append(("batch", batch_name, version, len(entries)))
    entries += [("dim", name, version if name in changed else parts["dim"][name][0].part, 0) for name in DIMENSION_TABLES]
    side_tables = {}
    for name, (_, key) in FACTS.items():
        loads = [r.part for r in parts["fact"].get(name, [])] + [version]
        entries += [("fact", name, load, place) for place, load in enumerate(loads)]
        last = facts[name].agg(F.max(key)).first()[0] or 0
        entries.append(("last_key", name, "", max(last, _last_key(parts, name))))
        if LOOKUPS[name]:
            side_tables[f"{root}/outdated/{name}/{version}"] = outdated[name]
            side_tables[f"{root}/waiting/{name}/{version}"] = _still_waiting(spark, root, name, rows[name], facts[name], parts)
            entries += [("outdated", name, version, 0), ("waiting", name, version, 0)]
    store.write_tables(side_tables)
    spark.createDataFrame([(version, *entry) for entry in entries], _PARTS).coalesce(1).write.mode("append").parquet(f"{root}/_parts")
    store.publish(spark, root, version, note=f"load {batch_name}")
    return version


def _load_dimensions(spark: SparkSession, root: str, version: str, staged: dict[str, DataFrame], revisions: dict[str, list],
                     start, end) -> tuple[dict[str, DataFrame], list[str]]:
    """The dimensions after this load, and the names of those that it wrote."""
    builders = {
        "dim_customers": lambda keyed: warehouse.dim_customers(staged["customers"], keyed=keyed),
        "dim_sellers": lambda keyed: warehouse.dim_sellers(staged["sellers"], keyed=keyed),
        "dim_products": lambda keyed: warehouse.dim_products(staged["products"], staged=True, keyed=keyed),
    }
    dims = {name: spark.read.parquet(f"{root}/dims/{name}/{rows[0].part}") for name, rows in revisions.items()}
    new = {}
    for name, (source, business_key, key) in DIMENSIONS.items():
        if name not in dims:
            new[name] = builders[name](True)
        elif not staged[source].isEmpty():
            new[name] = _upsert_dimension(dims[name], builders[name](False), business_key, key)
    if "dim_date" not in dims:
        new["dim_date"] = warehouse.dim_date(spark, start, end)
    written = _write_and_read(spark, {f"{root}/dims/{name}/{version}": df for name, df in new.items()})
    return {**dims, **dict(zip(new, written.values()))}, list(new)


def _last_key(parts: dict[str, dict[str, list]], fact: str) -> int:
    return parts["last_key"][fact][0].place if fact in parts["last_key"] else 0


def _waiting(spark: SparkSession, root: str, fact: str, parts: dict[str, dict[str, list]]) -> DataFrame | None:
    waiting = parts["waiting"].get(fact)
    return spark.read.parquet(f"{root}/waiting/{fact}/{waiting[0].part}") if waiting else None


def _fact_sources(spark: SparkSession, root: str, fact: str, staged: dict[str, DataFrame],
                  parts: dict[str, dict[str, list]]) -> tuple[DataFrame, DataFrame]:
    """Source rows with keys of all fact rows that this load writes, and (key, load) of all rows outdated after it."""
    source, key = FACTS[fact]
    rows = staged[source]
    outdated = spark.createDataFrame([], f"{key} long, load string")
    if parts["outdated"].get(fact):
        outdated = spark.read.parquet(f"{root}/outdated/{fact}/{parts['outdated'][fact][0].part}")
    replaced = None
    if fact == "fact_orders" and parts["fact"]:
        known = _stored_facts(spark, root, fact).select("order_id", key, "load")
        # Only what arrives is looked up, so this is as small as the batch.
        again = cut_lineage(rows.join(known, "order_id"))
        replaced = again.select(key, "load")
        fresh = rows.join(again.select("order_id"), "order_id", "left_anti")
        keyed = add_surrogate_key(fresh, key, base=_last_key(parts, fact), from_files=False).unionByName(again.drop("load"))
    else:
        keyed = add_surrogate_key(rows, key, base=_last_key(parts, fact))
    waiting = _waiting(spark, root, fact, parts)
    if waiting is not None:
        if replaced is not None:
            waiting = waiting.join(replaced.select(key), key, "left_anti")
        found = [waiting.join(staged[dim].select(column), column, "left_semi") for column, dim, _ in LOOKUPS[fact]]
        ready = found[0] if len(found) == 1 else found[0].unionByName(found[1]).dropDuplicates([key])
        stored = _stored_facts(spark, root, fact).select(key, "load")
        ready = cut_lineage(ready)
        if not ready.isEmpty():
            freed = stored.join(ready.select(key), key, "left_semi")
            replaced = freed if replaced is None else replaced.unionByName(freed)
            keyed = keyed.unionByName(ready)
    return keyed, outdated if replaced is None else outdated.unionByName(replaced)


def _still_waiting(spark: SparkSession, root: str, fact: str, rows: DataFrame, written: DataFrame,
                   parts: dict[str, dict[str, list]]) -> DataFrame:
    """Source rows with an id that no dimension row has: those of this load, and earlier ones that it did not write."""
    key = FACTS[fact][1]
    missing = F.lit(False)
    for column, _, dim_key in LOOKUPS[fact]:
        missing = missing | (F.col(column).isNotNull() & F.col(dim_key).isNull())
    found = rows.join(written.select(key, *[dim_key for *_, dim_key in LOOKUPS[fact]]), key).filter(missing).select(rows.columns)
    earlier = _waiting(spark, root, fact, parts)
    return found if earlier is None else found.unionByName(earlier.join(rows.select(key), key, "left_anti"))


def _verify_load(spark: SparkSession, changed: dict[str, DataFrame], dims: dict[str, DataFrame], facts: dict[str, DataFrame],
                 quality: str) -> None:
    store.write_tables({f"{quality}/constraints": warehouse.gold_constraint_check({**changed, **facts}),
                        f"{quality}/orphans": warehouse.gold_orphan_keys({**dims, **facts})})
    bad = (spark.read.parquet(f"{quality}/constraints").filter(F.col("violations") > 0).collect()
           + spark.read.parquet(f"{quality}/orphans").filter(F.col("orphan_count") > 0).collect())
    if bad:
        raise warehouse.LoadError(f"load checks failed: {bad}")


def incremental_load(spark: SparkSession, root: str, batches: list[tuple[str, dict[str, DataFrame]]],
                     start=dates.CALENDAR_START, end=dates.CALENDAR_END) -> DataFrame:
    """Load the batches one after the other into the warehouse under ``root``; return fact_orders.

    Batches that are published already are skipped, so a run that was stopped
    goes on with the first one that is not.
    """
    for name, batch in batches:
        if store.current_version(spark, root) is None:
            load_first_batch(spark, root, name, batch, start, end)
        else:
            merge_batch(spark, root, name, batch, start, end)
    return read_gold_table(spark, root, "fact_orders")
