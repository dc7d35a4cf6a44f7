"""What promotions sold: turnover divided among them, under the names they had, and with the rest of the basket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import ROUNDING_PROMO_CODE, TICKET_PROMO_CODE
from tillroll.operators.facts import without_promo_code
from tillroll.operators.joins import LINE_KEY, RECEIPT_KEY, null_safe_join
from tillroll.operators.metrics import SUM_MONEY


def _or_zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0))


def apportioned_promo_turnover(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per promotion code: its lines, and its part of their turnover and discount.

    A line is divided among its discounts in proportion to what each gave (column ``given``), or equally if none gave
    anything. Lines without discounts go to the NULL code, so the parts add up to the real totals. Cash rounding is no
    promotion here.
    """
    by_code = (without_promo_code(discounts).groupBy(*LINE_KEY, "promo_code")
               .agg(F.sum(F.abs(_or_zero("given"))).alias("given"), F.count(F.lit(1)).alias("n")))
    # After the grouping a line key has no more rows than there are promotions.
    of_line = Window.partitionBy(*LINE_KEY)
    given, n = F.sum("given").over(of_line), F.sum("n").over(of_line)
    part = F.when(given > 0, F.col("given").cast("double") / given.cast("double")).otherwise(F.col("n") / n)
    parts = by_code.select(*LINE_KEY, "promo_code", part.alias("part"))

    divided = null_safe_join(lines.select(*LINE_KEY, "line_amount", "line_discount"), parts, LINE_KEY)

    def total(amount: str) -> Column:
        return F.sum(_or_zero(amount).cast("double") * F.coalesce("part", F.lit(1.0)))

    return divided.groupBy("promo_code").agg(F.count(F.lit(1)).alias("lines"), total("line_amount").alias("sales"),
                                             total("line_discount").alias("discount"))


def names_on_days(code_days: DataFrame, periods: DataFrame) -> DataFrame:
    """``promo_code`` and ``oper_day`` with the name and mechanic that the code had on that day, if any.

    Of overlapping periods the one that began last counts, then the smallest name and mechanic.
    """
    held = ((F.col("p.promo_code") == F.col("d.promo_code"))
            & F.coalesce(F.col("oper_day") >= F.col("valid_from"), F.col("oper_day").isNotNull())
            & F.coalesce(F.col("oper_day") <= F.col("valid_to"), F.col("oper_day").isNotNull()))
    began = -F.unix_date("valid_from")
    order = F.struct(began.isNull(), began, F.col("promo_name").isNull(), "promo_name", F.col("mechanic").isNull(), "mechanic")
    return (code_days.alias("d").join(periods.alias("p"), held, "left").groupBy("d.promo_code", "oper_day")
            .agg(F.min(order).alias("first")).select("promo_code", "oper_day", "first.promo_name", "first.mechanic"))


def promo_sales_by_valid_name(lines: DataFrame, discounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales per promotion code and the name it had on the day of sale, as codes are given to new promotions.

    ``periods`` has promo_code, valid_from, valid_to, promo_name and mechanic. A line counts once per code, however many
    of its discounts have it. Cash rounding is no promotion here.
    """
    codes = without_promo_code(discounts).where(F.col("promo_code").isNotNull()).select(*LINE_KEY, "promo_code").distinct()
    names = names_on_days(codes.select("promo_code", "oper_day").distinct(), periods)
    sold = null_safe_join(lines.select(*LINE_KEY, "line_amount"), codes, LINE_KEY, "inner")
    return (null_safe_join(sold, names, ["promo_code", "oper_day"]).groupBy("promo_code", "promo_name", "mechanic")
            .agg(F.min("oper_day").alias("first_day"), F.max("oper_day").alias("last_day"),
                 F.count_distinct(F.struct(*RECEIPT_KEY)).alias("receipts"),
                 F.sum(_or_zero("line_amount")).cast(SUM_MONEY).alias("sales")))


def promo_basket_value(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per promotion and item: what its buyers spent on other goods, and what they spent when the item had no promotion.

    Each receipt counts once. Cash rounding and the shopper ticket are no promotions here.
    """
    codes = (discounts.where(~F.col("promo_code").isin(ROUNDING_PROMO_CODE, TICKET_PROMO_CODE))
             .select(*LINE_KEY, "promo_code").distinct())
    on_receipt = [*RECEIPT_KEY, "goods_code"]
    amounts = lines.groupBy(*on_receipt).agg(F.sum(_or_zero("line_amount")).alias("amount"))
    totals = amounts.groupBy(*RECEIPT_KEY).agg(F.sum("amount").alias("total"))
    items = (null_safe_join(amounts.where(F.col("goods_code").isNotNull()), totals, RECEIPT_KEY, "inner")
             .select(*on_receipt, (F.col("total") - F.col("amount")).alias("rest")))
    promoted = (null_safe_join(lines.where(F.col("goods_code").isNotNull()).select(*LINE_KEY), codes, LINE_KEY, "inner")
                .select(*on_receipt, "promo_code").distinct())

    def mean_rest() -> Column:
        return F.sum("rest").cast("double") / F.count(F.lit(1))

    both = null_safe_join(items, promoted, on_receipt)
    others = both.where(F.col("promo_code").isNull()).groupBy("goods_code").agg(
        F.count(F.lit(1)).alias("other_receipts"), mean_rest().alias("other_rest"))
    return (both.where(F.col("promo_code").isNotNull()).groupBy("promo_code", "goods_code")
            .agg(F.count(F.lit(1)).alias("promo_receipts"), mean_rest().alias("promo_rest"))
            .join(others, "goods_code", "left")
            .select("promo_code", "goods_code", "promo_receipts", "promo_rest",
                    F.coalesce("other_receipts", F.lit(0)).alias("other_receipts"), "other_rest"))
