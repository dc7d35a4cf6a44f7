"""Structured Streaming jobs over export files arriving in folders.

Export files (Parquet with ``file_name, file_offset, loaded_at, xml``) land in a
source folder as they are loaded. Each job reads the folder as a file stream in
arrival order and handles micro-batches with ``foreachBatch``; the checkpoint
folder records which files were processed, so a stopped job resumes where it
left off. Batch handling is idempotent (see ``tillroll.streaming.incremental``),
so a batch replayed after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.sources import xml_exports as X
from tillroll.streaming import incremental as inc
from tillroll.session import materialize, temporary_tables

FEED = "__feed"
SHOP_DAY_TABLE = "shop_day_metrics"
PROMO_DAY_TABLE = "promo_day_metrics"
SHOP_DAY_COLUMNS = ["shop", "oper_day", "shop_sales", "shop_receipts"]
PROMO_DAY_COLUMNS = ["oper_day", "shop", "promo_name", "promo_sales", "promo_receipts"]


def export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(inc.EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_receipt_landing(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "1 minute",
                          max_files_per_trigger: int | None = None):
    """Land sales export files as they arrive into ``target/receipt_lines`` and its quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            inc.land_sales_batch(batch, target, batch_id)

    return _run(export_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                available_now, processing_time)


def start_discount_landing(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           available_now: bool = True, processing_time: str = "1 minute",
                           max_files_per_trigger: int | None = None):
    """Land loyalty export files as they arrive; a malformed fragment stops the stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            inc.land_loyalty_batch(batch, target, batch_id)

    return _run(export_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                available_now, processing_time)


def start_day_metrics(spark: SparkSession, sales_dir: str, loyalty_dir: str, dictionary: DataFrame,
                      target: str, checkpoint: str, by: str = "shop", available_now: bool = True,
                      processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Keep shop-day (``by="shop"``) or promotion-day (``by="promo"``) metrics current.

    Both exports are one streaming query (a union of two file streams). Each
    micro-batch lands its new fragments, then recomputes the metrics of every
    shop's business day they touch from everything landed so far.
    """
    metric, table = ((metrics.shop_day_metrics_by_receipt_key, SHOP_DAY_TABLE) if by == "shop"
                     else (metrics.promo_day_metrics, PROMO_DAY_TABLE))
    sales = export_stream(spark, sales_dir, max_files_per_trigger).withColumn(FEED, F.lit("sales"))
    loyalty = export_stream(spark, loyalty_dir, max_files_per_trigger).withColumn(FEED, F.lit("loyalty"))
    fixed_dictionary = materialize(dictionary)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            with temporary_tables(spark):
                lines = inc.land_sales_batch(batch.where(F.col(FEED) == "sales").drop(FEED), target, batch_id)
                discounts = inc.land_loyalty_batch(batch.where(F.col(FEED) == "loyalty").drop(FEED), target, batch_id)
                touched = materialize(inc.touched_shop_days(lines, discounts))
                inc.recompute_shop_days(spark, target, touched, fixed_dictionary, metric, table)
        finally:
            batch.unpersist()

    return _run(sales.unionByName(loyalty), handle, checkpoint, available_now, processing_time)


def landed_receipt_lines(spark: SparkSession, target: str) -> DataFrame:
    return inc.landed_table(spark, target, inc.LINES, inc.receipt_lines_like(spark))


def landed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    like = X.quarantined_fragments(X.classify_sales_fragments(inc._no_fragments(spark)))
    return inc.landed_table(spark, target, inc.QUARANTINE, like)


def landed_discount_lines(spark: SparkSession, target: str) -> DataFrame:
    return inc.landed_table(spark, target, inc.DISCOUNTS, inc.discount_lines_like(spark))


def shop_day_metrics(spark: SparkSession, target: str) -> DataFrame:
    return inc.metrics_table(spark, target, SHOP_DAY_TABLE, SHOP_DAY_COLUMNS)


def promo_day_metrics(spark: SparkSession, target: str) -> DataFrame:
    return inc.metrics_table(spark, target, PROMO_DAY_TABLE, PROMO_DAY_COLUMNS)
