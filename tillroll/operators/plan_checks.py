"""Checks of the promotion plan: items in two projects at once, and discounts outside the planned days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import ROUNDING_PROMO_CODE, TICKET_PROMO_CODE


def planned_periods(plan: DataFrame) -> DataFrame:
    """Each project's distinct items and periods of at least one day: PROJID, ITEMID, ``start``, ``end``."""
    return (plan.select("PROJID", "ITEMID", F.to_date("FROMDATE").alias("start"), F.to_date("TODATE").alias("end"))
            .where("start <= end").distinct())


def plan_conflicts(plan: DataFrame) -> DataFrame:
    """Items that two projects plan on the same days, with the first and last such day.

    ``same_channel`` says whether both projects plan the item for the same sales channel.
    """
    periods = planned_periods(plan)
    channels = plan.groupBy("PROJID", "ITEMID").agg(F.collect_set("SALECHANELID").alias("channels"))
    first, second = (periods.select("ITEMID", *(F.col(c).alias(f"{c}_{side}") for c in ("PROJID", "start", "end"))) for side in "ab")
    spans = (first.join(second, "ITEMID").where("PROJID_a < PROJID_b and start_a <= end_b and start_b <= end_a")
             .select("ITEMID", F.col("PROJID_a").alias("project_a"), F.col("PROJID_b").alias("project_b"),
                     F.greatest("start_a", "start_b").alias("first_day"), F.least("end_a", "end_b").alias("last_day")).distinct())
    for side in "ab":
        spans = spans.join(channels.toDF(f"project_{side}", "ITEMID", f"channels_{side}"), [f"project_{side}", "ITEMID"])
    return spans.select("ITEMID", "project_a", "project_b", "first_day", "last_day",
                        F.arrays_overlap("channels_a", "channels_b").alias("same_channel"))


def off_plan_discounts(discounts: DataFrame, plan: DataFrame, plan_codes: DataFrame) -> DataFrame:
    """Discounts on planned items that tills gave outside the days of the plan, per shop, day, promotion and item.

    ``days_off`` counts from the nearest planned day: negative before the plan's start, positive after its end. Cash rounding
    and the shopper ticket are never planned.
    """
    promotions = plan_codes.where(~F.col("promo_code").isin(ROUNDING_PROMO_CODE, TICKET_PROMO_CODE))
    planned = (planned_periods(plan).join(promotions, "PROJID")
               .select("promo_code", F.col("ITEMID").alias("goods_code"), "start", "end").distinct())
    given = (discounts.where(F.col("oper_day").isNotNull()).groupBy("shop", "oper_day", "promo_code", "goods_code")
             .agg(F.count(F.lit(1)).alias("discounts")))
    off = (F.when(F.col("oper_day") > F.col("end"), F.datediff("oper_day", "end"))
           .when(F.col("oper_day") < F.col("start"), F.datediff("oper_day", "start")).otherwise(0))
    nearest = F.min(F.struct(F.abs("off"), -F.col("off"), "off"))["off"]
    return (given.join(planned, ["promo_code", "goods_code"]).withColumn("off", off)
            .groupBy("shop", "oper_day", "promo_code", "goods_code", "discounts").agg(nearest.alias("days_off"))
            .where("days_off <> 0"))
