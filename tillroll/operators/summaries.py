"""Summaries over the enriched rows: per promotion, per item name, per item code.

Unlike the day metrics, these keep the NULL group: unpromoted sales form their
own row. Receipts count distinct fiscal numbers with all NULL numbers counting
as one receipt. The per-promotion series for the rankings (sales, receipts and
discount) come from one fused aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import BY_NAME, ReportConfig
from tillroll.functions.measures import distinct_with_null, nonzero_ratio, round_cents_half_even
from tillroll.operators.joins import RECEIPT_KEY
from tillroll.operators.metrics import SUM_MONEY, SUM_QTY, excluding

LINE_ID = ["file_name", "file_offset", "position_index"]


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def promo_summary(enriched: DataFrame) -> DataFrame:
    """Per (promo_name, mechanic): sales, receipts and discount, sorted by the keys."""
    return (enriched.groupBy("promo_name", "mechanic")
            .agg(_money_sum("line_amount").alias("sales"),
                 distinct_with_null(F.col("fiscal_doc")).alias("receipts"),
                 _money_sum("line_discount").alias("discount"))
            .orderBy(F.asc_nulls_first("promo_name"), F.asc_nulls_first("mechanic")))


def promo_summary_lines_once(enriched: DataFrame) -> DataFrame:
    """As :func:`promo_summary`, adding each receipt line at most once per group.

    Lines are first reduced to one row per (group, line); a line carries one
    amount, so any of its rows gives the value. Receipts are unchanged.
    """
    keys = ["promo_name", "mechanic"]
    per_line = enriched.groupBy(*keys, *LINE_ID).agg(
        F.max("line_amount").alias("line_amount"),
        F.max("line_discount").alias("line_discount"),
        F.max("fiscal_doc").alias("fiscal_doc"),
        F.max(F.col("fiscal_doc").isNull().cast("int")).alias("_null_doc"))
    return (per_line.groupBy(*keys)
            .agg(_money_sum("line_amount").alias("sales"),
                 (F.count_distinct("fiscal_doc") + F.max("_null_doc")).alias("receipts"),
                 _money_sum("line_discount").alias("discount"))
            .orderBy(F.asc_nulls_first("promo_name"), F.asc_nulls_first("mechanic")))


def product_summary(enriched: DataFrame) -> DataFrame:
    """Per item name: sales, discounted quantity and two rounded row-weighted means.

    The means are summed as fixed-point decimals so the result does not depend
    on the order rows arrive in, then rounded half-even to cents.
    """
    def mean(c: str):
        return F.avg(F.col(c).cast("decimal(30,12)")).cast("double")

    return (enriched.groupBy("goods_name")
            .agg(_money_sum("line_amount").alias("sales"),
                 F.coalesce(F.sum("promo_qty"), F.lit(0)).cast(SUM_QTY).alias("qty"),
                 round_cents_half_even(mean("avg_promo_price")).alias("avg_price"),
                 round_cents_half_even(mean("discount_share")).alias("avg_discount_share"))
            .orderBy(F.asc_nulls_first("goods_name")))


def promo_series(enriched: DataFrame, cfg: ReportConfig = BY_NAME) -> DataFrame:
    """Per promotion, without the shopper ticket: sales, receipts and discount."""
    key = cfg.promo_key
    return excluding(enriched, key, cfg.ticket).groupBy(key).agg(
        _money_sum("line_amount").alias("sales"),
        distinct_with_null(F.col("fiscal_doc")).alias("receipts"),
        _money_sum("line_discount").alias("discount"))


def sales_by_promo(enriched: DataFrame, cfg: ReportConfig = BY_NAME) -> DataFrame:
    key = cfg.promo_key
    return excluding(enriched, key, cfg.ticket).groupBy(key).agg(_money_sum("line_amount").alias("sales"))


def receipts_by_promo(enriched: DataFrame, cfg: ReportConfig = BY_NAME) -> DataFrame:
    key = cfg.promo_key
    return excluding(enriched, key, cfg.ticket).groupBy(key).agg(
        distinct_with_null(F.col("fiscal_doc")).alias("receipts"))


def discount_by_promo(enriched: DataFrame, cfg: ReportConfig = BY_NAME) -> DataFrame:
    key = cfg.promo_key
    return excluding(enriched, key, cfg.ticket).groupBy(key).agg(_money_sum("line_discount").alias("discount"))


def daily_receipt_sketches(kept: DataFrame, key: str = "promo_name", sketch_bits: int = 14) -> DataFrame:
    """Per promotion and business day, a mergeable sketch of its fiscal numbers, and whether one was missing.

    Kept as a table, the sketches of any period can be merged without reading its receipts again.
    """
    return kept.groupBy(key, "oper_day").agg(
        F.hll_sketch_agg("fiscal_doc", F.lit(sketch_bits)).alias("sketch"), F.max(F.col("fiscal_doc").isNull()).alias("has_null"))


def approx_receipts_by_promo(sketches: DataFrame, from_day=None, to_day=None, cfg: ReportConfig = BY_NAME) -> DataFrame:
    """Receipts per promotion from merged :func:`daily_receipt_sketches`, by default of the whole period.

    The relative error is about 1 %. Missing fiscal numbers count as one receipt.
    """
    if from_day is not None:
        sketches = sketches.where(F.col("oper_day") >= F.lit(from_day).cast("date"))
    if to_day is not None:
        sketches = sketches.where(F.col("oper_day") <= F.lit(to_day).cast("date"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)) + F.max("has_null").cast("int")
    return excluding(sketches, cfg.promo_key, cfg.ticket).groupBy(cfg.promo_key).agg(
        estimate.cast("double").alias("receipts_estimate"))


def approx_item_day_receipts(kept: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Per (oper_day, shop, goods_code), approximate distinct fiscal numbers.

    Sketches grow with what they hold, so the many groups of few receipts stay small. With
    12 bits the relative error is about 1.6 %.
    """
    keys = ["oper_day", "shop", "goods_code"]
    cond = F.col("oper_day").isNotNull() & F.col("shop").isNotNull() & F.col("goods_code").isNotNull()
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("fiscal_doc", F.lit(sketch_bits)))
    return kept.where(cond).groupBy(*keys).agg(
        F.coalesce(estimate, F.lit(0)).cast("double").alias("item_receipts_estimate"))


def with_turnover_share(sales: DataFrame, key: str = "promo_name") -> DataFrame:
    """Each promotion's sales over the total of all rows, NULL when the total is 0.

    The grand total is a scalar subquery, so promotions are never gathered in one task.
    """
    total = sales.agg(F.sum("sales")).scalar()
    return sales.select(key, "sales", nonzero_ratio(F.col("sales"), total).alias("share"))


def item_price_realisation(enriched_by_code: DataFrame) -> DataFrame:
    """Per item code: line turnover over summed unit prices (NULL when that is 0)."""
    agg = enriched_by_code.groupBy("goods_code").agg(
        _money_sum("line_amount").alias("sales"),
        _money_sum("unit_price").alias("unit_price_sum"))
    return agg.withColumn("ratio", nonzero_ratio(F.col("sales"), F.col("unit_price_sum")))


def promo_period_counts(kept: DataFrame, from_day=None, to_day=None, key: str = "promo_name") -> DataFrame:
    """Promotions with sales in [from_day, to_day]: items, receipts, first and last day.

    A missing bound leaves that side open, so by default the whole period counts.
    """
    cond = F.col(key).isNotNull() & F.col("oper_day").isNotNull()
    if from_day is not None:
        cond = cond & (F.col("oper_day") >= F.lit(from_day).cast("date"))
    if to_day is not None:
        cond = cond & (F.col("oper_day") <= F.lit(to_day).cast("date"))
    return kept.where(cond).groupBy(key).agg(
        F.count_distinct("goods_code").alias("item_count"),
        F.count_distinct("fiscal_doc").alias("receipts"),
        F.min("oper_day").alias("first_day"),
        F.max("oper_day").alias("last_day"))


def card_day_metrics(kept: DataFrame) -> DataFrame:
    """Per loyalty card and business day: receipts, turnover and discount of its lines.

    A line carrying several discounts of the same card counts once; receipts are
    distinct receipt keys, so a re-exported receipt counts once. Lines are first
    reduced per (card, day, line), a partial aggregate that also absorbs a card
    or day holding a large share of the rows.
    """
    carded = kept.where(F.col("card_number").isNotNull() & F.col("oper_day").isNotNull())
    per_line = carded.groupBy("card_number", "oper_day", *LINE_ID).agg(
        F.max("line_amount").alias("line_amount"),
        F.max("line_discount").alias("line_discount"),
        F.min(F.struct(*RECEIPT_KEY)).alias("receipt"))
    return per_line.groupBy("card_number", "oper_day").agg(
        F.count_distinct("receipt").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        _money_sum("line_amount").alias("sales"),
        _money_sum("line_discount").alias("discount"))


def promo_daily_trend(kept: DataFrame, key: str = "promo_name") -> DataFrame:
    """Per promotion and business day across all shops: sales, receipts and discount.

    Sums follow the report (a line with two discounts of the promotion counts
    twice); receipts are distinct fiscal numbers. The rows chart a promotion
    over its period.
    """
    return (kept.where(F.col(key).isNotNull() & F.col("oper_day").isNotNull())
            .groupBy(key, "oper_day")
            .agg(_money_sum("line_amount").alias("sales"),
                 F.count_distinct("fiscal_doc").alias("receipts"),
                 _money_sum("line_discount").alias("discount")))
