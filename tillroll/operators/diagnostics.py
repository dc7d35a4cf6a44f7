"""Reconciliation views: where the exports and the dictionary disagree.

Each view explains a way the report's numbers differ from what a reader might
expect: discounts that match no sale, promotions the dictionary does not name,
dictionary rows that multiply facts, names shared by several codes, and fiscal
numbers shared by different receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import LINE_KEY, RECEIPT_KEY, null_safe_join
from tillroll.operators.metrics import SUM_MONEY
from tillroll.sources.xml_exports import DISCOUNT_LINE_COLUMNS


def orphan_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Discounts whose line key matches no receipt line, and whether the receipt exists.

    ``receipt_found`` is false when the whole receipt is missing or its day differs
    (a sale after midnight carries the next calendar day in the loyalty export).
    """
    line_keys = lines.select(*LINE_KEY).distinct()
    orphans = null_safe_join(discounts.select(*DISCOUNT_LINE_COLUMNS), line_keys, LINE_KEY, "left_anti")
    receipts = lines.select(*RECEIPT_KEY).distinct().withColumn("receipt_found", F.lit(True))
    found = null_safe_join(orphans, receipts, RECEIPT_KEY, "left")
    return found.select(*DISCOUNT_LINE_COLUMNS, F.coalesce("receipt_found", F.lit(False)).alias("receipt_found"))


def unlisted_promo_codes(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(promo_code, goods_code) pairs of the facts that the dictionary does not list."""
    pairs = dictionary.select("goods_code", "promo_code").distinct()
    promoted = facts.where(F.col("promo_code").isNotNull())
    unlisted = null_safe_join(promoted, pairs, ["goods_code", "promo_code"], "left_anti")
    return unlisted.groupBy("promo_code", "goods_code").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast(SUM_MONEY).alias("sales"))


def duplicate_dictionary_pairs(dictionary: DataFrame) -> DataFrame:
    """Dictionary (goods_code, promo_code) pairs listed more than once."""
    return (dictionary.groupBy("goods_code", "promo_code")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("promo_name").alias("name_count"))
            .where(F.col("row_count") > 1))


def shared_promo_names(dictionary: DataFrame) -> DataFrame:
    """Promotion names carried by more than one distinct promotion code."""
    named = dictionary.where(F.col("promo_name").isNotNull())
    return (named.groupBy("promo_name")
            .agg(F.count_distinct("promo_code").alias("codes"), F.count_distinct("goods_code").alias("items"))
            .where(F.col("codes") > 1))


def fiscal_doc_collisions(lines: DataFrame) -> DataFrame:
    """Fiscal numbers carried by more than one receipt key.

    Receipts are first reduced to distinct (fiscal_doc, receipt key) pairs, so a
    re-exported receipt is one receipt and no collision.
    """
    receipts = lines.where(F.col("fiscal_doc").isNotNull()).select("fiscal_doc", *RECEIPT_KEY).distinct()
    return (receipts.groupBy("fiscal_doc")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_distinct("shop").alias("shops"),
                 F.count_distinct("oper_day").alias("days"))
            .where(F.col("receipts") > 1))


def receipt_total_mismatch(lines: DataFrame) -> DataFrame:
    """Exported receipts whose header total differs from the sum of their line amounts.

    Each fragment is one exported receipt, so lines are summed per fragment; a
    re-exported receipt is checked once per export. A truncated or hand-edited
    receipt shows here before it distorts the shop turnover, which sums header
    totals. A NULL on either side counts as a difference.
    """
    # The header columns are the same on every line of a fragment, so grouping by
    # them too keeps one group per fragment and stays a hash aggregate.
    header = ("file_name", "file_offset", *RECEIPT_KEY, "fiscal_doc", "receipt_total")
    per_receipt = lines.groupBy(*header).agg(
        F.sum("line_amount").cast(SUM_MONEY).alias("lines_total"),
        F.count(F.lit(1)).alias("line_count"))
    difference = (F.col("receipt_total") - F.col("lines_total")).cast(SUM_MONEY)
    return (per_receipt.withColumn("difference", difference)
            .where(~F.col("receipt_total").eqNullSafe(F.col("lines_total")))
            .select(*RECEIPT_KEY, "fiscal_doc", "file_name", "file_offset", "receipt_total", "lines_total",
                    "difference", "line_count"))


def after_midnight_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Discounts that match no line on their own day but match one on the day before.

    The loyalty export dates a sale after midnight by its calendar day while the
    sales export keeps the business day, so the day-keyed join drops those
    discounts. This view finds them and the line they belong to, with the
    line's amount and discount, to size what the report loses.
    """
    orphans = orphan_discounts(lines, discounts).where(~F.col("receipt_found"))
    shifted = orphans.withColumn("loyalty_day", F.col("oper_day")).withColumn(
        "oper_day", F.date_sub(F.col("oper_day"), 1))
    matched_lines = lines.select(*LINE_KEY, "fiscal_doc", "line_amount", "line_discount",
                                 F.col("file_name").alias("line_file"), F.col("file_offset").alias("line_offset"),
                                 "position_index")
    joined = null_safe_join(shifted.drop("receipt_found"), matched_lines, LINE_KEY, "inner")
    return joined.select(
        F.col("loyalty_day"), F.col("oper_day").alias("business_day"), "shop", "till", "shift", "receipt_no",
        "line_no", "goods_code", "promo_code", "promo_qty", "file_name", "file_offset", "discount_index",
        "fiscal_doc", "line_file", "line_offset", "position_index", "line_amount", "line_discount")
