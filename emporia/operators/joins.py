"""Many-to-one lookups that stay balanced when a few keys hold many rows.

A shuffle join sends all rows of one key to one task, so a seller or
product holding a third of the items would make one task do a third of the
work.  There are two remedies.

``join_lookup`` leaves it to Spark, which broadcasts a small lookup and splits
a hot key's rows among tasks at run time.

``lookup_join`` salts the hot keys, whatever the session's settings:

1. the *hot* keys are those holding at least ``hot_share`` of the big
   side's rows, found with a partial aggregate over the key column; there
   are at most ``1 / hot_share`` of them, so the list is broadcast;
2. each big-side row with a hot key gets a salt in ``0 .. buckets-1`` from
   a per-row id (so even a hot group of identical copies spreads out);
   other rows get salt 0;
3. the lookup rows of hot keys are repeated once per salt (at most
   ``buckets / hot_share`` extra rows), and the join runs on (key, salt).

Both give what ``big.join(lookup, key, how)`` gives for a lookup holding at
most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01
DEFAULT_BUCKETS = 32


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join many rows to a grouped table with one row per key, where one key may hold a third of all rows.

    Spark splits the rows of such a key among tasks if both sides are dealt out for the join.  A table that
    was just grouped by the key is dealt out already, which would keep the key's rows in one task; the
    hint has it dealt anew.
    """
    return rows.join(lookup.hint("rebalance"), keys, how)


def hot_keys(big: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``big``'s rows (at most 1/hot_share keys).

    NULL is included when it is hot: NULL keys also crowd one task.
    """
    counts = big.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total")).withColumn("__one", F.lit(1))
    # The one-row total sits next to every per-key count through a constant key.
    joined = counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.filter(F.col("__n") >= F.lit(hot_share) * F.col("__total")).select(key)


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                hot: DataFrame | None = None, hot_share: float = DEFAULT_HOT_SHARE,
                buckets: int = DEFAULT_BUCKETS, row_id: str | Column | None = None) -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys salted over ``buckets`` tasks.

    ``hot`` may be given (a one-column frame of keys, e.g. from
    ``hot_keys`` over the source scan); ``row_id`` names a per-row unique
    column to salt by, else ``monotonically_increasing_id()`` is used, which
    is stable when ``big`` is a file scan with filters and projections.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports left and inner joins")
    hot = hot if hot is not None else hot_keys(big, key, hot_share)
    marks = hot.select(F.col(key).alias("__hot_key"), F.lit(True).alias("__hot"))
    rid = (F.col(row_id) if isinstance(row_id, str) else row_id) if row_id is not None else F.monotonically_increasing_id()
    salted = (big.withColumn("__rid", rid)
              .join(F.broadcast(marks), F.col(key).eqNullSafe(F.col("__hot_key")), "left")
              .withColumn("__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64("__rid"), F.lit(buckets)).cast("int"))
                          .otherwise(F.lit(0)))
              .drop("__hot_key", "__hot", "__rid"))
    replicated = (lookup.join(F.broadcast(marks), F.col(key) == F.col("__hot_key"), "left")
                  .withColumn("__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                  .otherwise(F.array(F.lit(0)))))
                  .drop("__hot_key", "__hot"))
    return salted.join(replicated, [key, "__salt"], how).drop("__salt")
