"""Incremental landing and day-metric upkeep shared by the streams and the refresh job.

A batch of export fragments (from a stream micro-batch or from newly loaded
files) is landed in three steps:

1. Fragments already landed in earlier batches are dropped before they are parsed, with an
   anti-join on ``(file_name, file_offset)`` against a list of the landed ones, so a
   re-delivered fragment adds nothing however late it comes. The others are parsed on all cores.
2. The batch's lines (or discounts) and quarantined fragments are added to their
   tables (see :mod:`tillroll.sinks.batches`). Replaying a batch after a crash
   replaces exactly that batch, and small batches are merged as they add up.
3. Day metrics are recomputed for every shop's business day that the batch touches, from all
   data landed so far. A new version of the metrics table has the new rows of those days
   and keeps the other days' partitions.

No watermark is used: a file loaded days late lands and updates its day like
any other, and a discount arriving before or after its sale still meets it,
because each recompute reads all that both landed tables hold on the affected days of a shop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import facts as facts_ops
from tillroll.operators import metrics
from tillroll.sinks.batches import add_batch, newest_batch, read_batches
from tillroll.sinks.versions import publish, read_current
from tillroll.sources import xml_exports as X
from tillroll.session import materialize

EXPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_offset", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])
LINES = "receipt_lines"
QUARANTINE = "receipt_quarantine"
DISCOUNTS = "discount_lines"
# The fragments landed so far, by file and offset.
SALES_FRAGMENTS = "sales_fragments"
LOYALTY_FRAGMENTS = "loyalty_fragments"


def landed_table(spark: SparkSession, target: str, name: str, like: DataFrame) -> DataFrame | None:
    """A landed table read with the schema of ``like``; None before its first batch."""
    return read_batches(spark, f"{target}/{name}", like.schema)


def _unseen(fragments: DataFrame, target: str, name: str, tables: list[str], batch_id: int) -> DataFrame:
    """The fragments, each once, that no other batch landed, by the list of landed ones in ``target/name``.

    Only the entries of the batch's own files are compared. One shuffle drops the batch's copies and deals it to all cores.
    """
    spark, keys, root = fragments.sparkSession, fragments.select(*X.FRAGMENT_ID), f"{target}/{name}"
    if newest_batch(spark, root) is None:
        # Tables landed before there was such a list name their fragments themselves.
        landed = [read_batches(spark, f"{target}/{table}", keys.schema, apart_from=batch_id) for table in tables]
        landed = [rows for rows in landed if rows is not None]
        if landed:
            add_batch(reduce(DataFrame.union, landed).distinct(), root, -1)
    parts = max(spark.sparkContext.defaultParallelism, fragments.rdd.getNumPartitions())
    once = fragments.select(*X.FRAGMENT_ID, "xml").repartition(parts, *X.FRAGMENT_ID).distinct()
    listed = read_batches(spark, root, keys.schema, apart_from=batch_id)
    if listed is None:
        return once
    own = listed.join(F.broadcast(fragments.select("file_name").distinct()), "file_name", "left_semi")
    return once.join(own, list(X.FRAGMENT_ID), "left_anti")


def land_sales_batch(fragments: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Land one batch of sales fragments; returns the batch's new lines."""
    new = _unseen(fragments, target, SALES_FRAGMENTS, [LINES, QUARANTINE], batch_id)
    rows = materialize(X.sales_landing_rows(X.classify_sales_fragments(new)))
    add_batch(X.quarantine_of_landing_rows(rows), f"{target}/{QUARANTINE}", batch_id)
    lines = add_batch(X.lines_of_landing_rows(rows), f"{target}/{LINES}", batch_id, partition_by="oper_day")
    # Receipts without lines are not listed: landed again, they add nothing.
    add_batch(rows.select(*X.FRAGMENT_ID).distinct(), f"{target}/{SALES_FRAGMENTS}", batch_id)
    return lines


def land_loyalty_batch(fragments: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Land one batch of loyalty fragments strictly; returns the batch's new discounts.

    A malformed fragment raises before anything of the batch is written.
    """
    new = _unseen(fragments, target, LOYALTY_FRAGMENTS, [DISCOUNTS], batch_id)
    rows = materialize(X.loyalty_landing_rows(X.parse_loyalty_fragments(new)))
    X.require_valid(rows)
    discounts = add_batch(X.discounts_of_landing_rows(rows), f"{target}/{DISCOUNTS}", batch_id, partition_by="oper_day")
    add_batch(rows.select(*X.FRAGMENT_ID).distinct(), f"{target}/{LOYALTY_FRAGMENTS}", batch_id)
    return discounts


def recompute_shop_days(spark: SparkSession, target: str, touched: DataFrame, dictionary: DataFrame,
                        metric: Callable[[DataFrame], DataFrame], table: str) -> None:
    """Recompute ``metric`` for the shops' days in ``touched``; other shops keep their rows of those days.

    Lines and discounts join only within a shop's day (both are part of the line
    key), so the facts are complete when both landed tables are restricted to ``touched``.
    """
    # A batch touches a handful of calendar days; naming them lets the scans
    # read only those days' partitions of the landed tables.
    days = [r.oper_day for r in touched.select("oper_day").distinct().collect()]
    lines = landed_table(spark, target, LINES, receipt_lines_like(spark))
    if not days or lines is None:
        return
    discounts = landed_table(spark, target, DISCOUNTS, discount_lines_like(spark))
    if discounts is None:
        discounts = discount_lines_like(spark)

    def of_days(rows: DataFrame, how: str) -> DataFrame:
        return rows.where(F.col("oper_day").isin(days)).join(F.broadcast(touched), ["oper_day", "shop"], how)

    facts = facts_ops.build_facts(of_days(lines, "left_semi"), of_days(discounts, "left_semi"), dictionary)
    result = metric(metrics.without_rounding(facts))
    before = read_current(spark, f"{target}/{table}", like=result)
    if before is not None:
        result = result.unionByName(of_days(before.where(F.col("shop").isNotNull()), "left_anti"))
    # One marker row per recomputed day replaces a day even when it now has no
    # metric rows; readers drop markers (their key columns are NULL).
    markers = touched.select("oper_day").distinct().select(
        *[F.col(c) if c == "oper_day" else F.lit(None).cast(t).alias(c)
          for c, t in ((f.name, f.dataType) for f in result.schema.fields)])
    publish(result.unionByName(markers), f"{target}/{table}", partition_by="oper_day", keep_other_parts=True)


def _no_fragments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EXPORT_SCHEMA)


def receipt_lines_like(spark: SparkSession) -> DataFrame:
    """An empty frame with the receipt-line schema."""
    return X.receipt_lines_from_classified(X.classify_sales_fragments(_no_fragments(spark)))


def discount_lines_like(spark: SparkSession) -> DataFrame:
    """An empty frame with the discount-line schema."""
    return X.discount_lines_from_parsed(X.parse_loyalty_fragments(_no_fragments(spark)))


def touched_shop_days(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """The distinct days and shops of the given lines and discounts; those without a day or shop have no metrics."""
    keys = ["oper_day", "shop"]
    return lines.select(*keys).unionByName(discounts.select(*keys)).dropna().distinct()


_SUM, _COUNT = metrics.SUM_MONEY.simpleString(), "bigint"
METRIC_TYPES = {"shop": "bigint", "oper_day": "date", "promo_name": "string", "shop_sales": _SUM,
                "shop_receipts": _COUNT, "promo_sales": _SUM, "promo_receipts": _COUNT}


def metrics_table(spark: SparkSession, target: str, table: str, columns: list[str]) -> DataFrame:
    """The maintained metrics without the day markers; no rows before the first landing."""
    none = spark.createDataFrame([], ", ".join(f"{c} {METRIC_TYPES[c]}" for c in columns))
    rows = read_current(spark, f"{target}/{table}", like=none)
    return none if rows is None else rows.where(F.col("shop").isNotNull())
