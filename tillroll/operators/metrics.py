"""Day metrics per item, promotion and shop, and the enrichment of every fact row.

All metrics are taken after removing the cash-rounding promotion (a NULL name is
kept, since NULL is not the rounding name). Group keys that are NULL are left out
of the day metrics, so such rows later receive 0.

Every aggregate here is partial (map-side) first, so
a hot shop or item is pre-aggregated before the shuffle. Distinct receipt counts
shuffle on the group key plus ``fiscal_doc``, which spreads hot groups too. The
"first row per receipt" is a ``min`` over a struct ordered like the document, an
aggregate rather than a window. Rows are first reduced to one per exported receipt by a
hash aggregate, so the large group of missing fiscal numbers is small when it is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import BY_NAME, ReportConfig
from tillroll.functions.measures import positive_ratio
from tillroll.operators.joins import RECEIPT_KEY, broadcast_if_small, split_heavy_keys

SUM_MONEY = T.DecimalType(28, 2)
SUM_QTY = T.DecimalType(28, 3)

# Document order of fact rows: the line's place in its export, then its discount's.
DOCUMENT_ORDER = ("file_name", "file_offset", "position_index", "discount_file", "discount_offset", "discount_index")

ITEM_METRICS = ["item_sales", "item_receipts", "item_discount", "item_qty"]
PROMO_METRICS = ["promo_sales", "promo_receipts"]
SHOP_METRICS = ["shop_sales", "shop_receipts"]
RATIOS = ["discount_share", "promo_share_of_shop", "item_share_of_promo", "avg_promo_price"]
ENRICHMENT = ITEM_METRICS + PROMO_METRICS + SHOP_METRICS + RATIOS

# Day metrics of up to this size are broadcast to the rows they are joined to.
BROADCAST_METRICS_BYTES = 10 * 2**20

FIRST_ROW_COLUMNS = ["fiscal_doc", "shop", "oper_day", "receipt_total", "file_name", "file_offset", "position_index"]


def excluding(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` is not exactly ``value``; NULL rows stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def without_rounding(facts: DataFrame, cfg: ReportConfig = BY_NAME) -> DataFrame:
    return excluding(facts, cfg.promo_key, cfg.rounding)


def _sum(c: str, dtype: T.DecimalType) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def item_day_metrics(kept: DataFrame) -> DataFrame:
    """Per (oper_day, shop, goods_code): sales, receipts, discount and discounted quantity."""
    keys = ["oper_day", "shop", "goods_code"]
    return kept.where(_non_null(keys)).groupBy(*keys).agg(
        _sum("line_amount", SUM_MONEY).alias("item_sales"),
        F.count_distinct("fiscal_doc").alias("item_receipts"),
        _sum("line_discount", SUM_MONEY).alias("item_discount"),
        _sum("promo_qty", SUM_QTY).alias("item_qty"),
    )


def promo_day_metrics(kept: DataFrame, promo_key: str = "promo_name") -> DataFrame:
    """Per (oper_day, shop, promotion): sales and distinct receipts."""
    keys = ["oper_day", "shop", promo_key]
    return kept.where(_non_null(keys)).groupBy(*keys).agg(
        _sum("line_amount", SUM_MONEY).alias("promo_sales"),
        F.count_distinct("fiscal_doc").alias("promo_receipts"),
    )


def first_row_per_receipt(kept: DataFrame) -> DataFrame:
    """The first fact row of each fiscal number; all NULL numbers form one group."""
    # The lines of an exported receipt share its header, so one row stands for them.
    header = ["shop", "oper_day", "receipt_total"]
    exported = kept.groupBy("fiscal_doc", "file_name", "file_offset", *header).agg(
        F.min("position_index").alias("position_index"))
    first = F.min(F.struct("file_name", "file_offset", "position_index", *header)).alias("first")
    return exported.groupBy("fiscal_doc").agg(first).select(
        "fiscal_doc", "first.shop", "first.oper_day", "first.receipt_total",
        "first.file_name", "first.file_offset", "first.position_index")


def shop_day_metrics(first_rows: DataFrame) -> DataFrame:
    """Per (shop, oper_day) over first rows: receipt turnover and receipt count."""
    keys = ["shop", "oper_day"]
    return first_rows.where(_non_null(keys)).groupBy(*keys).agg(
        _sum("receipt_total", SUM_MONEY).alias("shop_sales"),
        F.count("fiscal_doc").alias("shop_receipts"),
    )


def receipts_by_key(kept: DataFrame) -> DataFrame:
    """One row per receipt key (NULL equal to NULL) with its first row's total."""
    columns = ["file_name", "file_offset", "receipt_total"]
    exported = kept.select(*RECEIPT_KEY, *columns).distinct()
    return exported.groupBy(*RECEIPT_KEY).agg(F.min(F.struct(*columns)).alias("first")).select(*RECEIPT_KEY, "first.receipt_total")


def shop_day_metrics_by_receipt_key(kept: DataFrame) -> DataFrame:
    """Per (shop, oper_day): turnover and count of receipts by their full key.

    A re-exported receipt has one key and counts once; fiscal numbers play no part.
    """
    keys = ["shop", "oper_day"]
    return receipts_by_key(kept).where(_non_null(keys)).groupBy(*keys).agg(
        _sum("receipt_total", SUM_MONEY).alias("shop_sales"),
        F.count(F.lit(1)).alias("shop_receipts"),
    )


def promo_shop_day_shares(promo_day: DataFrame, shop_day: DataFrame) -> DataFrame:
    """Each promotion day beside its shop's turnover and its share of it."""
    joined = promo_day.join(shop_day, ["shop", "oper_day"], "left")
    return joined.select(
        "oper_day", "shop", "promo_name", "promo_sales", "promo_receipts",
        F.coalesce("shop_sales", F.lit(0).cast(SUM_MONEY)).alias("shop_sales"),
        F.coalesce("shop_receipts", F.lit(0).cast("bigint")).alias("shop_receipts"),
    ).withColumn("share", positive_ratio(F.col("promo_sales"), F.col("shop_sales")))


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def enrich(kept: DataFrame, item_day: DataFrame, promo_day: DataFrame, shop_day: DataFrame,
           promo_key: str = "promo_name", counts: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Attach the three day metrics to every row, fill numeric NULLs with 0, add ratios.

    Joins use plain equality, so a row with a NULL key gets 0 metrics. Every
    numeric NULL, ids included, becomes 0; text and dates stay NULL.

    ``counts`` gives the number of ``rows`` per day, shop, item and promotion. With it, metrics of up to
    ``BROADCAST_METRICS_BYTES`` are broadcast, and in joins with larger ones heavy keys are split over several tasks. A
    shop's day may hold most rows.
    """
    base_cols = kept.columns
    place = F.xxhash64(*DOCUMENT_ORDER)
    item_keys, promo_keys, shop_keys = ["oper_day", "shop", "goods_code"], ["oper_day", "shop", promo_key], ["shop", "oper_day"]
    if counts is not None:
        # Computed once, so that the columns it is made of need not pass through every join.
        joined, place = kept.withColumn("_place", place), F.col("_place")
        for day_metrics, keys in ((item_day, item_keys), (promo_day, promo_keys), (shop_day, shop_keys)):
            checked = broadcast_if_small(day_metrics, BROADCAST_METRICS_BYTES)
            joined = (split_heavy_keys(joined, day_metrics, keys, counts(), place) if checked is day_metrics
                      else joined.join(checked, keys, "left"))
    else:
        # Rows without a promotion match no promotion metrics. They may be most rows of a shop's day,
        # so a second key spreads them over all tasks of that join.
        spread = F.when(F.col(promo_key).isNull(), place).otherwise(F.lit(0).cast("long"))
        promo_day = promo_day.withColumn("_spread", F.lit(0).cast("long"))
        joined = (kept.withColumn("_spread", spread)
                  .join(item_day, item_keys, "left")
                  .join(promo_day, [*promo_keys, "_spread"], "left")
                  .join(shop_day, shop_keys, "left"))
    joined = joined.select(*base_cols, *ITEM_METRICS, *PROMO_METRICS, *SHOP_METRICS)
    filled = joined.na.fill(0, subset=_numeric_columns(joined))
    return filled.select(
        "*",
        positive_ratio(F.col("item_discount"), F.col("item_sales")).alias("discount_share"),
        positive_ratio(F.col("promo_sales"), F.col("shop_sales")).alias("promo_share_of_shop"),
        positive_ratio(F.col("item_sales"), F.col("promo_sales")).alias("item_share_of_promo"),
        positive_ratio(F.col("item_sales"), F.col("item_qty")).alias("avg_promo_price"),
    )


def enrich_facts(facts: DataFrame, cfg: ReportConfig = BY_NAME, by_receipt_key: bool = False,
                 land: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The enriched fact rows: rounding removed, day metrics and four ratios attached.

    ``by_receipt_key`` counts shop receipts by their full key instead of by fiscal
    number, the choice for multi-day data where fiscal numbers repeat.

    Pass ``land`` (such as ``materialize``) where all rows and columns are wanted. It writes the day metrics
    before they are joined, so that their size is known: small ones are broadcast, else heavy keys are split. Views that read few columns are
    better off without: the optimizer then drops the joins they don't need.
    """
    kept = without_rounding(facts, cfg)
    item_day = item_day_metrics(kept)
    promo_day = promo_day_metrics(kept, cfg.promo_key)
    shop_day = (shop_day_metrics_by_receipt_key(kept) if by_receipt_key
                else shop_day_metrics(first_row_per_receipt(kept)))
    if land is None:
        return enrich(kept, item_day, promo_day, shop_day, cfg.promo_key)
    counts = kept.groupBy("oper_day", "shop", "goods_code", cfg.promo_key).agg(F.count(F.lit(1)).alias("rows"))
    return enrich(kept, land(item_day), land(promo_day), land(shop_day), cfg.promo_key, cache(lambda: land(counts)))
