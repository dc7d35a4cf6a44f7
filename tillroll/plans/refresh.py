"""Daily shop metrics kept current by re-running a batch job as export files arrive.

Each run looks for loads it has not processed yet. A load is a
``(file_name, loaded_at)`` pair of either export, and a log of processed loads
lives beside the metrics. The run lands the new loads' fragments, recomputes
every shop's business day they touch from everything landed so far, and replaces those
rows of the metrics table. The log is written last, so a run that
dies midway is simply repeated by the next run, and landing and recompute are
idempotent (see ``tillroll.streaming.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.sinks.batches import add_batch, newest_batch, read_batches
from tillroll.streaming import incremental as inc
from tillroll.session import materialize, temporary_tables

LOADS = "_processed_loads"
TABLE = "shop_day_metrics"
COLUMNS = ["shop", "oper_day", "shop_sales", "shop_receipts"]


def _loads(export: DataFrame, feed: str) -> DataFrame:
    return export.select(F.lit(feed).alias("feed"), "file_name", "loaded_at").distinct()


def refresh_daily_metrics(spark: SparkSession, pos_export: DataFrame, loyalty_export: DataFrame,
                          dictionary: DataFrame, target: str) -> DataFrame:
    """Bring ``target``'s shop-day metrics up to date; returns the whole metrics table.

    Receipts are identified by their full key, so a receipt re-exported in a
    later file counts once and the result does not depend on how loads were
    grouped into runs.
    """
    with temporary_tables(spark):
        _refresh(spark, pos_export, loyalty_export, dictionary, target)
    return inc.metrics_table(spark, target, TABLE, COLUMNS)


def _refresh(spark: SparkSession, pos_export: DataFrame, loyalty_export: DataFrame, dictionary: DataFrame, target: str) -> None:
    log_path = f"{target}/{LOADS}"
    current = _loads(pos_export, "sales").unionByName(_loads(loyalty_export, "loyalty"))
    batch_id = 0
    log = read_batches(spark, log_path, current.schema)
    if log is not None:
        current = current.join(log, ["feed", "file_name", "loaded_at"], "left_anti")
        batch_id = newest_batch(spark, log_path) + 1
    new_loads = materialize(current)
    if not new_loads.take(1):
        return

    def of_feed(export: DataFrame, feed: str) -> DataFrame:
        keys = new_loads.where(F.col("feed") == feed).select("file_name", "loaded_at")
        return export.join(keys, ["file_name", "loaded_at"], "left_semi")

    lines = inc.land_sales_batch(of_feed(pos_export, "sales"), target, batch_id)
    discounts = inc.land_loyalty_batch(of_feed(loyalty_export, "loyalty"), target, batch_id)
    touched = materialize(inc.touched_shop_days(lines, discounts))
    inc.recompute_shop_days(spark, target, touched, dictionary, metrics.shop_day_metrics_by_receipt_key, TABLE)
    add_batch(new_loads, log_path, batch_id)
