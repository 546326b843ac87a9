"""Lasting changes in the weekly revenue of product categories."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import money
from emporia.operators.cleaning import staged_category

SHORTEST = 4
PENALTY = 3.0


def split_series(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """First places of the stretches that explain a series best.

    The total is the squared distance of each value from the mean of its stretch, plus a penalty per stretch.  The best
    ends with k stretches follow from those with k - 1.  The distances are never more than with one stretch, so no more stretches
    are tried than their penalties can pay for.  Equal totals: fewest stretches, then earliest breaks.
    """
    n = len(values)
    values = values - values.mean()
    spread = float((values ** 2).sum())
    if n < 2 * shortest or not spread:
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    start, end = np.meshgrid(np.arange(n + 1), np.arange(n + 1), indexing="ij")
    size = np.maximum(end - start, 1)
    cost = np.where(end - start >= shortest, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / size, np.inf)
    price = penalty * math.log(n) * spread / n
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]  # least cost from a place to the end, by number of stretches
    most = min(n // shortest, int(spread / price) + 2)
    for _ in range(most):
        rest.append((cost + rest[-1]).min(axis=1))
    totals = [rest[k][0] + k * price for k in range(1, most + 1)]
    slack = 1e-9 * min(totals)
    k = next(k for k, total in enumerate(totals, 1) if total <= min(totals) + slack)
    found, at = [0], 0
    for left in range(k - 1, 0, -1):
        onward = cost[at] + rest[left]
        at = int(np.flatnonzero(onward <= onward.min() + slack)[0])
        found.append(at)
    return found


def revenue_breaks(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stretches of weeks in which a category's revenue kept its level, and the change from one to the next.

    Items are summed per category and week first, so a category's series is as long as the calendar, however many items it has.
    """
    bought = F.to_date("order_purchase_timestamp")
    first, last = orders.agg(F.min(bought), F.max(bought)).first()
    result = "product_category_name string, stretch int, first_week date, weeks int, mean_revenue double, change double"
    monday = first and first + dt.timedelta(days=-first.weekday() % 7)
    weeks = first and ((last - monday).days + 1) // 7
    if not weeks or weeks < 1:
        return items.sparkSession.createDataFrame([], result)
    week = F.floor(F.datediff("day", F.lit(monday)) / 7).cast("int")
    weekly = (items.select("order_id", "product_id", F.coalesce(money.cents("price"), F.lit(0)).alias("price"))
              .join(orders.select("order_id", bought.alias("day")), "order_id")
              .join(products.select("product_id", staged_category().alias("product_category_name")), "product_id")
              .groupBy("product_category_name", week.alias("week")).agg(F.sum("price").cast("double").alias("revenue"))
              .filter(F.col("week").between(0, weeks - 1)))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[rows["week"]] = rows["revenue"]
        starts = split_series(series)
        parts = np.split(series, starts[1:])
        means = [float(part.mean()) for part in parts]
        changes = [None, *[b / a - 1 if a else None for a, b in zip(means, means[1:])]]
        return pd.DataFrame({"product_category_name": rows["product_category_name"].iloc[0], "stretch": range(1, len(parts) + 1),
                             "first_week": [monday + dt.timedelta(weeks=s) for s in starts], "weeks": [len(part) for part in parts],
                             "mean_revenue": means, "change": pd.Series(changes, dtype="object")})

    return weekly.groupBy("product_category_name").applyInPandas(stretches, result)
