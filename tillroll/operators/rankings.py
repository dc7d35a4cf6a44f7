"""Top-k rankings: the tables the report's charts plot.

Each ranking orders by its measure descending and breaks ties by the key
ascending with NULL first, so the result is deterministic. A global top-k plans
as ``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those are merged, so no full sort of the input happens. Per-shop rankings use a
``row_number`` window whose limit Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import nonzero_ratio, percent_label


def top_k(df: DataFrame, measure: str, key: str, k: int, key_nulls_first: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, numbered by ``rank`` from 1."""
    key_order = F.asc_nulls_first(key) if key_nulls_first else F.asc(key)
    best = df.orderBy(F.desc(measure), key_order).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(measure), key_order)).cast("int")
    return best.select(rank.alias("rank"), *df.columns)


def top_by_share(shares: DataFrame, key: str = "promo_name", k: int = 15) -> DataFrame:
    """Top ``k`` promotions by turnover share, with labels rescaled to the kept slices."""
    kept = top_k(shares.where(F.col("share").isNotNull()).select(key, "share"), "share", key, k)
    kept_total = F.sum("share").over(Window.partitionBy())
    label = percent_label(F.lit(100.0) * nonzero_ratio(F.col("share"), kept_total))
    return kept.select("rank", key, "share", label.alias("percent_label")).orderBy("rank")


def top_by_receipts(receipts: DataFrame, key: str = "promo_name", k: int = 10) -> DataFrame:
    return top_k(receipts.select(key, "receipts"), "receipts", key, k).orderBy("rank")


def top_by_discount(discounts: DataFrame, key: str = "promo_name", k: int = 10) -> DataFrame:
    return top_k(discounts.select(key, "discount"), "discount", key, k).orderBy("rank")


def top_items_by_realisation(realisation: DataFrame, k: int = 10) -> DataFrame:
    rows = realisation.where(F.col("ratio").isNotNull()).select("goods_code", "ratio")
    return top_k(rows, "ratio", "goods_code", k, key_nulls_first=False).orderBy("rank")


def top_per_group(df: DataFrame, group: str, measure: str, key: str, k: int) -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``measure`` (ties by key, NULL first)."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc_nulls_first(key))
    ranked = df.select("*", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", key, measure)
