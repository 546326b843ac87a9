"""Dense surrogate keys 1..N without sorting or moving rows.

A global ``row_number()`` sends every row to one task.  Instead, rows keep the
place that they have in storage: a row's key is the number of rows in earlier
files plus its index within its file, both of which Spark exposes for file
scans.  A tiny table with one row per file gives every file its offset.  How a
scan is split into tasks does not matter, so the keys hold even if executors
join or tasks are re-run in between.

Rows that do not come straight from files (or of which a filter dropped some,
which would leave gaps) are first written to the checkpoint folder together
with their partition and position; counts and keys both read that copy.

Cost: one extra pass that reads no data columns, plus a broadcast of one row
per file or partition.  No row is shuffled, and a key or a group of copies
holding a third of all rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import cut_lineage

_POSITION_BITS = 33


def _placed_by_file(df: DataFrame) -> DataFrame | None:
    """Rows with their file (``__part``) and index in it (``__pos``); None if ``df`` is not a file scan."""
    try:
        return df.withColumns({"__part": F.col("_metadata.file_path"), "__pos": F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def _placed_by_checkpoint(df: DataFrame) -> DataFrame:
    """A stored copy of the rows with their partition and position at the time of writing."""
    # The documented layout: partition index in the upper 31 bits, position in the lower 33.
    stored = cut_lineage(df.withColumn("__rowid", F.monotonically_increasing_id()))
    return stored.withColumns({"__part": F.shiftright("__rowid", _POSITION_BITS),
                               "__pos": F.col("__rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))}).drop("__rowid")


def _row_counts(placed: DataFrame) -> DataFrame:
    return cut_lineage(placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"), F.max("__pos").alias("__last")))


def add_surrogate_key(df: DataFrame, name: str, base: int | DataFrame = 0, from_files: bool = True) -> DataFrame:
    """Return ``df`` with a leading bigint column ``name`` holding base+1..base+N.

    ``base`` may be an int or a one-row DataFrame with a single bigint column,
    which lets an incremental load continue after the current maximum key.
    ``df`` is a table with any filters and projections.  For a join or another
    computed frame pass ``from_files=False``.
    """
    if isinstance(base, DataFrame):
        base = base.first()[0] or 0
    placed = _placed_by_file(df) if from_files else None
    counts = _row_counts(placed) if placed is not None else None
    if counts is None or not counts.filter(F.col("__last") + 1 != F.col("__rows")).isEmpty():
        placed = _placed_by_checkpoint(df)
        counts = _row_counts(placed)
    # One row per file or partition: small by construction, so one task and a broadcast are fine here.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    key = (F.lit(base + 1) + F.col("__offset") + F.col("__pos")).cast("bigint")
    return placed.join(F.broadcast(offsets), "__part").withColumn(name, key).select(name, *df.columns)
