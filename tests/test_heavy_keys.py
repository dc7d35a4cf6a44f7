"""Joins with day metrics when most rows belong to one shop's day."""

from __future__ import annotations

from statistics import median

import pytest
from helpers import assert_same_rows, rows_of
from pyspark.sql import functions as F

from tillroll.operators import facts as facts_ops
from tillroll.operators import metrics
from tillroll.operators.joins import split_heavy_keys
from tillroll.session import materialize
from tillroll.sources import xml_exports as X

ROWS = 40_000


@pytest.fixture
def shuffled_joins(spark):
    """No automatic broadcasts, and every shuffle partition stays a task of its own."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_heavy_shop_day_is_split(spark, shuffled_joins):
    # Four fifths of the rows belong to shop 0, a tenth has no shop, the rest is spread over 400 shops.
    shop = F.when(F.col("id") % 10 < 8, 0).when(F.col("id") % 10 == 8, None).otherwise(1 + F.col("id") % 4000 / 10).cast("int")
    rows = materialize(spark.range(ROWS).select("id", shop.alias("shop")))
    counts = rows.groupBy("shop").agg(F.count(F.lit(1)).alias("rows"))
    shops = spark.range(300).select(F.col("id").cast("int").alias("shop"), (F.col("id") * 2).alias("sales"))

    def largest_task(joined) -> float:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        sizes += [0] * (int(spark.conf.get("spark.sql.shuffle.partitions")) - len(sizes))
        return max(sizes) / max(1, median(sizes))

    joined = split_heavy_keys(rows, shops, ["shop"], counts, F.xxhash64("id"))
    plain = rows.join(shops, "shop", "left")
    assert largest_task(plain) > 3 >= largest_task(joined)
    assert_same_rows(rows_of(joined, ["id", "shop", "sales"]), rows_of(plain, ["id", "shop", "sales"]))


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, shop int")
    counts = rows.groupBy("shop").agg(F.count(F.lit(1)).alias("rows"))
    assert split_heavy_keys(rows, rows.select("shop", F.lit(1).alias("n")), ["shop"], counts, F.xxhash64("id")).count() == 0


def test_splitting_changes_no_metrics(spark, data_dir, shuffled_joins, monkeypatch):
    monkeypatch.setattr(metrics, "BROADCAST_METRICS_BYTES", -1)
    base = data_dir / "odd"
    tables = [spark.read.parquet(str(base / f"{t}.parquet")) for t in ("pos_export", "loyalty_export", "promo_dictionary")]
    facts = materialize(facts_ops.build_facts(X.receipt_lines(tables[0]), X.discount_lines(tables[1]), tables[2]))
    plain = metrics.enrich_facts(facts)
    split = metrics.enrich_facts(facts, land=materialize)
    assert "_piece" in split._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(rows_of(split, plain.columns), rows_of(plain))


def test_columns_that_place_a_row_do_not_pass_through_the_joins(spark, data_dir, shuffled_joins, monkeypatch):
    monkeypatch.setattr(metrics, "BROADCAST_METRICS_BYTES", -1)
    base = data_dir / "odd"
    tables = [spark.read.parquet(str(base / f"{t}.parquet")) for t in ("pos_export", "loyalty_export", "promo_dictionary")]
    facts = materialize(facts_ops.build_facts(X.receipt_lines(tables[0]), X.discount_lines(tables[1]), tables[2]))
    sales = metrics.enrich_facts(facts, land=materialize).select("goods_code", "item_sales", "promo_sales", "shop_sales")
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(") == 1
