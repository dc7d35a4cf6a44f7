"""What promotions achieved: planned items against their sales, and daily units with and without."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import ROUNDING_PROMO_CODE, TICKET_PROMO_CODE
from tillroll.operators.joins import LINE_KEY, null_safe_join
from tillroll.operators.metrics import SUM_MONEY, SUM_QTY

PLANNED_ITEM = ("PROJID", "ITEMID", "FROMDATE", "TODATE")


def plan_vs_actual(plan: DataFrame, plan_codes: DataFrame, lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per planned item and project period: its sales, and those under the project's promotions.

    A line counts once, however many of its discounts belong to the project. To that end the
    promotion codes of a line are gathered first (a line has few), and sales are summed per item, day and set
    of codes before they meet the plan.
    """
    codes = plan_codes.where(F.col("promo_code").isNotNull())
    by_project = codes.groupBy("PROJID").agg(F.collect_set("promo_code").alias("project_codes"))
    planned = (plan.groupBy(*PLANNED_ITEM).agg(F.min("ITEMNAME").alias("ITEMNAME"))
               .join(by_project, "PROJID", "left"))

    of_line = (discounts.join(codes.select("promo_code").distinct(), "promo_code", "left_semi")
               .groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("promo_code")).alias("line_codes")))
    daily = (null_safe_join(lines.select(*LINE_KEY, "line_amount"), of_line, LINE_KEY, "left")
             .groupBy("goods_code", "oper_day", "line_codes").agg(F.sum("line_amount").alias("amount")))

    during = ((F.col("ITEMID") == F.col("goods_code"))
              & F.col("oper_day").between(F.to_date("FROMDATE"), F.to_date("TODATE")))
    promoted = F.coalesce(F.arrays_overlap("line_codes", "project_codes"), F.lit(False))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_MONEY)

    return (planned.join(daily, during, "left").withColumn("promoted", promoted)
            .groupBy(*PLANNED_ITEM, "ITEMNAME", F.greatest(F.size("project_codes"), F.lit(0)).cast("long").alias("code_count"))
            .agg(F.max("promoted").alias("sold"),
                 total(F.when(F.col("promoted"), F.col("amount"))).alias("promo_sales"),
                 total("amount").alias("item_sales"))
            .select(*PLANNED_ITEM, "ITEMNAME", "code_count", "sold", "promo_sales", "item_sales"))


def promo_uplift(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per promotion and item: mean daily units while the promotion ran, against the other days.

    A promotion runs from its first to its last promoted sale anywhere. Cash rounding and the shopper
    ticket are no promotions in this sense. All units of the item count, promoted or not.
    """
    named = facts.dropna(subset=["promo_code", "promo_name", "goods_code", "oper_day"])
    pairs = (named.where(~F.col("promo_code").isin(ROUNDING_PROMO_CODE, TICKET_PROMO_CODE))
             .groupBy("promo_code", "goods_code").agg(F.min("oper_day").alias("first"), F.max("oper_day").alias("last")))
    periods = pairs.groupBy("promo_code").agg(F.min("first").alias("first_day"), F.max("last").alias("last_day"))

    first, last = lines.agg(F.min("oper_day"), F.max("oper_day")).first()
    all_days = (last - first).days + 1 if first else 0
    daily = (lines.where(F.col("oper_day").isNotNull()).groupBy("goods_code", "oper_day")
             .agg(F.coalesce(F.sum("line_qty"), F.lit(0)).cast(SUM_QTY).alias("units")))

    ran = F.col("oper_day").between(F.col("first_day"), F.col("last_day"))
    units = (pairs.select("promo_code", "goods_code").join(periods, "promo_code").join(daily, "goods_code")
             .groupBy("promo_code", "goods_code", "first_day", "last_day")
             .agg(F.sum(F.when(ran, F.col("units")).otherwise(0)).cast("double").alias("promo_units"),
                  F.sum(F.when(ran, 0).otherwise(F.col("units"))).cast("double").alias("base_units")))
    promo_days = (F.datediff("last_day", "first_day") + 1).cast("long")
    rates = (units.withColumn("promo_days", promo_days)
             .withColumn("base_days", F.lit(all_days).cast("long") - F.col("promo_days"))
             .withColumn("promo_daily_qty", F.col("promo_units") / F.col("promo_days"))
             .withColumn("base_daily_qty", F.when(F.col("base_days") > 0, F.col("base_units") / F.col("base_days"))))
    uplift = F.when(F.col("base_daily_qty") > 0, F.col("promo_daily_qty") / F.col("base_daily_qty"))
    return rates.select("promo_code", "goods_code", "first_day", "last_day", "promo_days", "base_days",
                        "promo_daily_qty", "base_daily_qty", uplift.alias("uplift"))
