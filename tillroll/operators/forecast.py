"""Daily units of each item in the coming week, with the same forecast made for the last known week as a test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import SUM_QTY

WEEK = dt.timedelta(7)
HISTORY = 4 * WEEK  # how far back a forecast looks


def weekday_factors(daily: DataFrame, first: dt.date, last: dt.date) -> Column:
    """How a day's weekday compares with the mean day from ``first`` to ``last``, over all items; 1 where unknown."""
    dates = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    sold = {day: float(units) for day, units in daily.where(F.col("oper_day").between(first, last))
            .groupBy("oper_day").agg(F.sum("units")).collect()}  # a row for each of at most 28 days
    mean = sum(sold.values()) / len(dates)
    factor = F.lit(1.0)
    for weekday in range(7):
        alike = [sold.get(d, 0.0) for d in dates if d.weekday() == weekday]
        if alike and mean > 0:
            factor = F.when(F.weekday("day") == weekday, max(0.0, sum(alike) / len(alike) / mean)).otherwise(factor)
    return factor


def forecast_week(daily: DataFrame, items: DataFrame, known_from: dt.date, start: dt.date) -> DataFrame:
    """``goods_code``, ``day`` and ``predicted_qty`` for the seven days from ``start``, using earlier days only.

    A forecast is the item's mean daily units of up to four weeks, days without sales included, times the factor of its weekday.
    """
    first, last = max(known_from, start - HISTORY), start - dt.timedelta(1)
    means = (daily.where(F.col("oper_day").between(first, last)).groupBy("goods_code")
             .agg((F.sum("units").cast("double") / ((last - first).days + 1)).alias("mean")))
    days = F.explode(F.sequence(F.lit(start), F.lit(start + WEEK - dt.timedelta(1)))).alias("day")
    predicted = F.greatest(F.coalesce("mean", F.lit(0.0)) * weekday_factors(daily, first, last), F.lit(0.0))
    return items.join(means, "goods_code", "left").select("goods_code", "mean", days).select("goods_code", "day", predicted.alias("predicted_qty"))


def item_days(lines: DataFrame) -> DataFrame:
    """Units per item and business day, over all shops. To be landed, as forecasts read them several times."""
    return (lines.where(F.col("oper_day").isNotNull()).groupBy("goods_code", "oper_day")
            .agg(F.coalesce(F.sum("line_qty"), F.lit(0)).cast(SUM_QTY).alias("units")))


def forecast_item_demand(daily: DataFrame) -> DataFrame:
    """Forecasts for the last known week, beside its actual units, and for the week after it.

    ``daily`` is that of :func:`item_days`. Items first sold in the last week have no forecast.
    """
    columns = ["goods_code", "day", "actual_qty", "predicted_qty"]
    first, latest = daily.agg(F.min("oper_day"), F.max("oper_day")).first()
    sold = daily.where(F.col("goods_code").isNotNull())
    if first is None or latest - first < WEEK:
        return sold.select("goods_code", F.col("oper_day").alias("day"), F.col("units").alias("actual_qty"),
                           F.lit(0.0).alias("predicted_qty")).where(F.lit(False))
    test = latest - WEEK + dt.timedelta(1)
    items = sold.where(F.col("oper_day") < test).select("goods_code").distinct()
    actual = sold.select("goods_code", F.col("oper_day").alias("day"), F.col("units").alias("actual_qty"))
    tested = (forecast_week(daily, items, first, test).join(actual, ["goods_code", "day"], "left")
              .withColumn("actual_qty", F.coalesce("actual_qty", F.lit(0).cast(SUM_QTY))))
    coming = forecast_week(daily, items, first, latest + dt.timedelta(1)).withColumn("actual_qty", F.lit(None).cast(SUM_QTY))
    return tested.select(*columns).union(coming.select(*columns))
