"""Receipts as a whole: their current exported version, turnover as late files arrive, and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import RECEIPT_KEY, null_safe_join
from tillroll.operators.metrics import SUM_MONEY
from tillroll.sources.xml_exports import FRAGMENT_ID, RECEIPT_LINE_COLUMNS


def current_versions(version_rows: DataFrame) -> DataFrame:
    """The lines of the latest exported version of each receipt.

    ``version_rows`` are those of ``xml_exports.receipt_version_rows``: a version without positions
    still replaces earlier ones. The latest version has the greatest file name, then offset. A fragment
    that lacks part of the receipt key can't be recognised again, so it always stays.

    Only receipts exported more than once have versions to drop, so the lines are matched against
    those few fragments and not regrouped by receipt.
    """
    versions = version_rows.select(*RECEIPT_KEY, *FRAGMENT_ID).dropna(subset=list(RECEIPT_KEY)).distinct()
    latest = (versions.groupBy(*RECEIPT_KEY)
              .agg(F.count(F.lit(1)).alias("versions"), F.max(F.struct(*FRAGMENT_ID)).alias("latest"))
              .where("versions > 1"))
    replaced = (versions.join(latest, list(RECEIPT_KEY))
                .where(F.struct(*FRAGMENT_ID) != F.col("latest")).select(*FRAGMENT_ID))
    lines = version_rows.where(F.col("position_index").isNotNull())
    return lines.join(replaced, list(FRAGMENT_ID), "left_anti").select(*RECEIPT_LINE_COLUMNS)


def receipt_items(lines: DataFrame) -> DataFrame:
    """The distinct items of each receipt: the receipt key and ``goods_code``."""
    return lines.where(F.col("goods_code").isNotNull()).select(*RECEIPT_KEY, "goods_code").distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of items found on the same receipt, with how much oftener than by chance (``lift``).

    ``items`` are those of :func:`receipt_items`, landed, as they are read several times. Pairs are
    counted on the map side, so only one row per pair and task is shuffled.
    """
    receipts = items.select(*RECEIPT_KEY).distinct().count()
    sold = items.groupBy("goods_code").agg(F.count(F.lit(1)).alias("receipts"))
    first, second = (items.withColumnRenamed("goods_code", name) for name in ("item_a", "item_b"))
    pairs = (null_safe_join(first, second, RECEIPT_KEY, "inner").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts_both")))
    counted = (pairs.join(sold.toDF("item_a", "receipts_a"), "item_a")
               .join(sold.toDF("item_b", "receipts_b"), "item_b"))
    expected = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return counted.select("item_a", "item_b", "receipts_both", "receipts_a", "receipts_b",
                          (F.col("receipts_both") * F.lit(float(receipts)) / expected).alias("lift"))


def turnover_as_known(version_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Per business day and load day: the day's receipts and turnover as known after that day's loads.

    ``version_rows`` are those of ``xml_exports.receipt_version_rows``. ``loads`` has each fragment's first ``load_day``.
    ``final_share`` compares with what is known in the end.

    A version of a receipt counts from its load until a later version is loaded. So each fragment adds to one load day and
    is taken off at most at one other, and the figures are running sums of few rows per business day.
    """
    rest = RECEIPT_KEY[1:]
    amounts = (version_rows.where(F.col("oper_day").isNotNull()).groupBy(*RECEIPT_KEY, *FRAGMENT_ID)
               .agg(F.sum(F.coalesce("line_amount", F.lit(0))).alias("sales"),
                    F.max(F.col("position_index").isNotNull().cast("long")).alias("receipts"))
               .join(loads.select(*FRAGMENT_ID, "load_day"), list(FRAGMENT_ID)))
    complete = F.lit(True)
    for column in rest:
        complete = complete & F.col(column).isNotNull()

    later = Window.partitionBy(*RECEIPT_KEY).orderBy(*(F.desc(c) for c in FRAGMENT_ID)).rowsBetween(Window.unboundedPreceding, -1)
    versions = amounts.where(complete).withColumn("replaced_on", F.min("load_day").over(later))
    known = versions.where(F.col("replaced_on").isNull() | (F.col("replaced_on") > F.col("load_day")))
    added = known.select("oper_day", "load_day", "receipts", "sales")
    removed = known.where(F.col("replaced_on").isNotNull()).select("oper_day", "replaced_on", -F.col("receipts"), -F.col("sales"))
    # Without a complete key nothing tells versions apart: all stay, and equal keys are one receipt.
    unclear = amounts.where(~complete)
    first_seen = unclear.where("receipts > 0").groupBy(*RECEIPT_KEY).agg(F.min("load_day").alias("load_day"))
    nothing = F.lit(0).cast("long")
    changes = (added.union(removed)
               .union(unclear.select("oper_day", "load_day", nothing, "sales"))
               .union(first_seen.select("oper_day", "load_day", F.lit(1).cast("long"), nothing))
               .union(amounts.select("oper_day", "load_day", nothing, nothing)))
    daily = changes.groupBy("oper_day", "load_day").agg(F.sum("receipts").alias("receipts"), F.sum("sales").alias("sales"))

    so_far = Window.partitionBy("oper_day").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("oper_day", "load_day", F.sum("receipts").over(so_far).alias("receipts"),
                           F.sum("sales").over(so_far).cast(SUM_MONEY).alias("sales"))
    final = F.max_by("sales", "load_day").over(Window.partitionBy("oper_day"))
    return running.withColumn("final_share", F.when(final > 0, F.col("sales").cast("double") / final.cast("double")))
