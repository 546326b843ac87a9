"""Shifts in the distribution of amounts from one load to the next, from a small summary of each load."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Accuracy of the quantile sketches (a rank is off by about 0.25%), and the shares at which two of them are compared.
SKETCH_SIZE, STEPS = 2000, 1024
#: A difference counts as a shift beyond this share plus what chance allows for the numbers of values.
TOLERANCE, CHANCE = 0.05, 1.63


@F.pandas_udf(DoubleType())
def _largest_gap(one: pd.Series, other: pd.Series) -> pd.Series:
    """The largest difference between two distributions, from the amounts at equal steps of their shares."""
    def gap(a: np.ndarray, b: np.ndarray) -> float:
        amounts = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, amounts, "right") / len(a) - np.searchsorted(b, amounts, "right") / len(b)).max())

    return pd.Series([gap(a, b) for a, b in zip(one, other)], dtype="float64")


def summarize(loads: dict[str, DataFrame], by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Per load and measure: its rows, missing values and a quantile sketch.

    ``loads`` maps a measure to rows with the columns of the load (``by``) and the measure.
    """
    parts = [rows.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(name).isNull()).alias("missing"),
                                   F.kll_sketch_agg_double(name, SKETCH_SIZE).alias("sketch"))
             .select(*by, F.lit(name).alias("measure"), "row_count", "missing", "sketch") for name, rows in loads.items()]
    return reduce(DataFrame.union, parts)


def compare_loads(summaries: DataFrame, by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Compare each load with all earlier ones together, from their summaries alone.

    ``drift`` is the largest difference between the shares of values up to any amount; it is NULL, and nothing has ``shifted``,
    if either side has no values.
    """
    earlier = Window.partitionBy("measure").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)  # one row per load
    values = F.col("row_count") - F.col("missing")
    known = (summaries.withColumn("n", values).withColumn("m", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .withColumn("others", F.kll_merge_agg_double("sketch").over(earlier)))
    ranks = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    both = (F.col("n") > 0) & (F.col("m") > 0)
    limit = TOLERANCE + CHANCE * F.sqrt(1 / F.col("n") + 1 / F.col("m"))
    gap = _largest_gap(F.kll_sketch_get_quantile_double("sketch", ranks), F.kll_sketch_get_quantile_double("others", ranks))
    # The sketches of loads without values cannot be asked for quantiles.
    drifts = known.filter(both).select(*by, "measure", gap.alias("drift"))
    return (known.join(drifts, [*by, "measure"], "left")
            .select(*by, "measure", "row_count", "missing",
                    F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median"),
                    "drift", F.when(both, F.col("drift") > limit).otherwise(False).alias("shifted")))
