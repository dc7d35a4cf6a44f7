from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast
from tillroll.session import materialize
from tillroll.sources import xml_exports as X


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    return materialize(forecast.item_days(X.receipt_lines(spark.read.parquet(str(data_dir / "sf0.01" / "pos_export.parquet")))))


def test_forecasts_beat_last_weeks_sales(daily):
    units = {(r.goods_code, r.oper_day): r.units for r in daily.collect()}
    latest = max(day for _, day in units)
    rows = forecast.forecast_item_demand(daily).collect()
    items = {item for item, day in units if item is not None and day < latest - dt.timedelta(6)}
    assert sorted((r.goods_code, r.day) for r in rows) == sorted(
        (item, latest + dt.timedelta(n)) for item in items for n in range(-6, 8))
    assert all(r.predicted_qty >= 0 for r in rows)
    tested = [r for r in rows if r.day <= latest]
    assert all(r.actual_qty is None for r in rows if r.day > latest)
    assert all(r.actual_qty == units.get((r.goods_code, r.day), Decimal(0)) for r in tested)
    error = sum((r.predicted_qty - float(r.actual_qty)) ** 2 for r in tested)
    naive = sum(float(units.get((r.goods_code, r.day - dt.timedelta(7)), 0) - r.actual_qty) ** 2 for r in tested)
    assert error < naive


def test_the_tested_week_does_not_shape_its_forecasts(daily):
    latest = daily.agg(F.max("oper_day")).first()[0]
    start = latest - dt.timedelta(6)
    changed = daily.withColumn("units", F.when(F.col("oper_day") >= start, F.col("units") * 3 + 1).otherwise(F.col("units")))

    def tested(rows):
        found = forecast.forecast_item_demand(rows).where(F.col("day") <= latest).collect()
        return {(r.goods_code, r.day): r.predicted_qty for r in found}

    assert tested(changed) == pytest.approx(tested(daily))


def test_too_short_a_history_gives_no_forecasts(daily):
    assert forecast.forecast_item_demand(daily.where(F.lit(False))).count() == 0
    first = daily.agg(F.min("oper_day")).first()[0]
    assert forecast.forecast_item_demand(daily.where(F.col("oper_day") == first)).count() == 0
