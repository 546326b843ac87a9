"""Next-quarter demand per product category.

The history is the number of distinct orders per category and purchase
quarter.  Quarters not fully covered by the data (the last, partial one) are
not used.  Each category's series, with quarters that had no orders filled
in as 0, is forecast as a level plus a damped trend: the level is the mean
of the last ``level_quarters`` complete quarters, the trend the
least-squares slope (Spark's ``regr_slope``) over the last
``trend_quarters``, and the forecast ``level + damping * slope``, floored
at 0.  On the order history a straight-line trend overshoots once growth
levels off, which the damping guards against; backtests over several
origins favoured this over both a plain trend and repeating the last
quarter.  A backtest column reports the error of the same model predicting
the last complete quarter from the quarters before it, next to the error of
repeating the quarter before.

Everything is a grouped aggregate over one row per (category, quarter); the
category-by-quarter grid is bounded by categories times quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.cleaning import staged_category


def quarter_index(ts) -> F.Column:
    return F.year(ts) * 4 + F.quarter(ts) - 1


def quarterly_category_orders(items: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(category, q, orders) history and the one-row frame of the data's last complete quarter."""
    cats = products.select("product_id", staged_category().alias("product_category_name"))
    purchased = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", quarter_index("order_purchase_timestamp").alias("q"))
    history = (items.select("order_id", "product_id").join(cats, "product_id").join(purchased, "order_id")
               .groupBy("product_category_name", "q").agg(F.count_distinct("order_id").alias("orders")))
    last_day = orders.agg(F.to_date(F.max("order_purchase_timestamp")).alias("d"))
    # The quarter holding the last purchase is complete only if that day is its last day.
    bounds = last_day.select(
        F.when(F.col("d") == F.last_day(F.add_months(F.trunc("d", "quarter"), 2)),
               quarter_index("d")).otherwise(quarter_index("d") - 1).alias("last_complete"))
    return history, bounds


def _fit(series: DataFrame, upto: str, level_quarters: int, trend_quarters: int) -> DataFrame:
    """Level, slope and last value per category from quarters up to ``upto``."""
    recent = series.filter((F.col("q") <= F.col(upto)) & (F.col("q") > F.col(upto) - max(level_quarters, trend_quarters)))
    in_level = F.col("q") > F.col(upto) - level_quarters
    in_trend = F.col("q") > F.col(upto) - trend_quarters
    return recent.groupBy("product_category_name", upto).agg(
        F.avg(F.when(in_level, F.col("orders"))).alias("level"),
        F.regr_slope(F.when(in_trend, F.col("orders")), F.when(in_trend, F.col("q"))).alias("slope"),
        F.count(F.when(in_trend, F.lit(1))).alias("history_quarters"),
        F.max_by("orders", "q").alias("last_orders"),
    )


def _predict(damping: float) -> F.Column:
    return F.greatest(F.lit(0.0), F.col("level") + F.lit(damping) * F.coalesce(F.col("slope"), F.lit(0.0)))


def category_demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame, level_quarters: int = 2,
                             trend_quarters: int = 4, damping: float = 0.5) -> DataFrame:
    history, bounds = quarterly_category_orders(items, orders, products)
    start = history.groupBy("product_category_name").agg(F.min("q").alias("first_q"))
    grid = (start.withColumn("__one", F.lit(1)).join(bounds.withColumn("__one", F.lit(1)), "__one")
            .filter(F.col("first_q") <= F.col("last_complete"))
            .select("product_category_name", "last_complete",
                    F.explode(F.sequence("first_q", "last_complete")).alias("q")))
    series = (grid.join(history, ["product_category_name", "q"], "left")
              .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("double")))
    fitted = _fit(series, "last_complete", level_quarters, trend_quarters)
    target = F.col("last_complete") + 1
    forecast = fitted.select(
        "product_category_name",
        (F.floor(target / 4)).cast("int").alias("forecast_year"),
        (target % 4 + 1).cast("int").alias("forecast_quarter"),
        _predict(damping).alias("forecast_orders"),
        F.col("last_orders").cast("bigint").alias("last_quarter_orders"),
        F.col("slope").alias("trend_per_quarter"),
        F.col("history_quarters").cast("int"),
    )
    # Backtest: the same model without the last complete quarter, predicting it.
    back = series.withColumn("upto", F.col("last_complete") - 1).filter(F.col("q") <= F.col("upto"))
    back_fit = _fit(back, "upto", level_quarters, trend_quarters)
    actual = series.filter(F.col("q") == F.col("last_complete")).select(
        "product_category_name", F.col("orders").alias("actual"))
    backtest = back_fit.join(actual, "product_category_name").select(
        "product_category_name",
        F.abs(_predict(damping) - F.col("actual")).alias("backtest_abs_error"),
        F.abs(F.col("last_orders") - F.col("actual")).alias("naive_abs_error"),
    )
    return forecast.join(backtest, "product_category_name", "left")
