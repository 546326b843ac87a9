"""Mix sources to target weights.

Each source gets a budget of words.  Its documents are put in a random but
repeatable order by a hash key, running totals of words are formed along that
order, and the order is cut where the budget ends.  A budget above the source's
size repeats the whole source first.

Running totals over a source of any size need no task that sees the whole
source: the hash keys are spread evenly, so equal ranges of keys hold about
equally many rows.  Totals per range are small and give every range its start;
rows are then summed within their range only.  About the square root of the row
count is used as the number of ranges, so neither the ranges of a source nor the
rows of a range grow faster than that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.tables import count_words, read_table
from emporia.session import cut_lineage

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def repeating_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """One row per source with its weight: sources in code-point order, NULL last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return (docs.select(source).distinct()
            .select(source, F.get(choices, (place % len(weights)).cast("int")).alias("weight")))


def _label(source: str) -> Column:
    """The source as a value that is never NULL, so that NULL sources join."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: DataFrame, size: str = "size", source: str = "source",
                order_by: tuple[str, ...] = ("doc_id",), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much of every document a mix of the sources takes.

    ``docs`` has a column of sizes in words; ``weights`` has one row per source
    with its ``weight`` (none, NULL or 0: the source is left out).  The mix is
    as large as all documents together.  No source is repeated more than
    ``max_epochs`` times; what it cannot take is shared among the others by weight.

    Returns the columns of ``docs`` with ``source_size``, ``target`` (of the
    document's source) and ``taken``, which replace columns of the same names.
    Documents are taken whole, so ``taken`` is a multiple of the size, and a
    source misses its target by at most half of the document at the cut.
    Documents without words are never taken.  Rows that agree in ``order_by``,
    source and size are interchangeable.  An empty table gives an empty result.
    """
    bits = max(1, math.ceil(math.log2(max(2, docs.count())) / 2))
    key = F.xxhash64(F.lit("mix"), *order_by)
    rows = docs.select(F.struct(*docs.columns).alias("row"), _label(source).alias("label"),
                       F.coalesce(F.col(size), F.lit(0)).cast("long").alias("words"), key.alias("key"),
                       F.shiftrightunsigned(key, 64 - bits).alias("range"))
    ranges = cut_lineage(rows.groupBy("label", "range").agg(F.sum("words").alias("range_words")))
    targets = _targets(ranges, weights.select(_label(source).alias("label"), F.col("weight").cast("double")), max_epochs)
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_words").over(before), F.lit(0)))
              .join(targets, "label"))

    order = [F.col("key"), *(F.col(f"row.`{c}`") for c in order_by), F.col("words")]
    until = Window.partitionBy("label", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("range_start") + F.sum("words").over(until) - F.col("words")
    epochs = F.floor(F.try_divide("goal", "all_words"))
    rest = F.col("goal") - epochs * F.col("all_words")
    copies = epochs + F.when(start + F.col("words") / 2 <= rest, 1).otherwise(0)
    added = {"source_size": F.col("all_words"), "target": F.col("goal"),
             "taken": F.when(F.col("words") > 0, F.col("words") * copies).otherwise(0).cast("long")}
    return (rows.join(starts, ["label", "range"])
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added],
                    *[value.alias(name) for name, value in added.items()]))


def _targets(ranges: DataFrame, weights: DataFrame, max_epochs: int) -> DataFrame:
    """Budget per source: its weight times one common level, or ``max_epochs`` times its size if that is less.

    The level is where the budgets add up to the size of all sources.  Sources
    sorted by the level at which each is full make it a running sum: with the
    first k full, the level is what they leave, divided by the other weights.
    The table holds one row per source.
    """
    sources = (ranges.groupBy("label").agg(F.sum("range_words").alias("all_words"))
               .join(weights.filter("weight > 0"), "label", "left")
               .withColumn("cap", F.when(F.col("weight").isNotNull(), F.col("all_words") * float(max_epochs)).otherwise(0.0))
               .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.partitionBy().orderBy(F.col("full_at").asc_nulls_first(), "label")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("all_words").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("label", "all_words",
                    F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("goal")))


def repeat_documents(mixed: DataFrame, size: str = "size") -> DataFrame:
    """The mix itself: every document as often as ``taken`` holds its size."""
    copies = F.when(F.col("taken") > 0, (F.col("taken") / F.col(size)).cast("int")).otherwise(0)
    return mixed.withColumn("taken", F.explode(F.array_repeat(F.col("taken"), copies)))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents with weights 5, 2, 1 in turn over the sources: doc_id, size, source_size, target, taken."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(docs, repeating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
