"""The fact table: receipt lines joined to their loyalty discounts and names.

A receipt line joins every discount with the same seven-column line key, NULL
equal to NULL. A line without a discount appears once with NULL discount
columns; a discount that matches no line vanishes (see ``orphan_discounts``).
A line with two discounts therefore yields two rows with the same amount, and
every later sum counts it twice, as the report always has.

The dictionary then adds promotion name, mechanic and item name on the exact
``(goods_code, promo_code)`` pair. It is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import ROUNDING_PROMO_CODE
from tillroll.operators.joins import LINE_KEY, broadcast_if_small, null_safe_join
from tillroll.sources.xml_exports import RECEIPT_LINE_COLUMNS

DISCOUNT_PAYLOAD = ["promo_code", "promo_qty", "advert_guid", "card_number", "advert_type",
                    "is_discount_purchase", "discount_type", "discount_file", "discount_offset", "discount_index"]
JOINED_COLUMNS = RECEIPT_LINE_COLUMNS + DISCOUNT_PAYLOAD
DICTIONARY_PAYLOAD = ["mechanic", "promo_name", "goods_name"]
FACT_COLUMNS = JOINED_COLUMNS + DICTIONARY_PAYLOAD
DICTIONARY_COLUMNS = ["promo_code", "goods_code", "mechanic", "promo_name", "goods_name"]

# Dictionaries of up to this size are broadcast to the fact join; larger ones are joined with a shuffle.
DICTIONARY_BROADCAST_BYTES = 100 * 2**20


def join_lines_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Left-join each receipt line to every discount with an equal line key."""
    d = discounts.select(
        *LINE_KEY, *DISCOUNT_PAYLOAD[:7],
        F.col("file_name").alias("discount_file"),
        F.col("file_offset").alias("discount_offset"),
        "discount_index")
    return null_safe_join(lines.select(*RECEIPT_LINE_COLUMNS), d, LINE_KEY, "left").select(*JOINED_COLUMNS)


def join_promo_dictionary(joined: DataFrame, dictionary: DataFrame,
                          broadcast_bytes: int = DICTIONARY_BROADCAST_BYTES) -> DataFrame:
    """Add mechanic, promotion and item names on the exact (item, code) pair.

    Repeated dictionary rows repeat the fact row, and an unlisted pair leaves the
    names NULL: the report's behaviour, kept so its totals reproduce.
    """
    dim = broadcast_if_small(dictionary.select(*DICTIONARY_COLUMNS), broadcast_bytes)
    return null_safe_join(joined, dim, ["goods_code", "promo_code"], "left").select(*FACT_COLUMNS)


def build_facts(lines: DataFrame, discounts: DataFrame, dictionary: DataFrame) -> DataFrame:
    return join_promo_dictionary(join_lines_discounts(lines, discounts), dictionary)


def without_promo_code(discounts: DataFrame, code: str = ROUNDING_PROMO_CODE) -> DataFrame:
    """Discounts other than ``code``; NULL codes are kept."""
    return discounts.where(~F.col("promo_code").eqNullSafe(F.lit(code)))


def build_facts_without_rounding(lines: DataFrame, discounts: DataFrame, dictionary: DataFrame,
                                 code: str = ROUNDING_PROMO_CODE) -> DataFrame:
    """Facts with cash-rounding discounts removed before the line join.

    A line whose only discount is rounding then keeps its sale as an unpromoted
    row, where the default report drops it with the rounding name.
    """
    return build_facts(lines, without_promo_code(discounts, code), dictionary)
