"""One dictionary entry per item and promotion, so that lookups neither repeat nor miss rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key`` its most frequent ``value``; of equally frequent ones the smallest. NULLs don't count."""
    counted = rows.dropna(subset=[key, value]).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.min(F.struct(-F.col("n"), value))[value].alias(value))


def clean_dictionary(dictionary: DataFrame) -> DataFrame:
    """The distinct pairs of promotion code and item, each code with one name and mechanic, each item with one name.

    Text is read without spaces around it. Names come from all rows of a code or item, so a pair gets them even
    where its own rows lack them.
    """
    texts = {c: F.nullif(F.trim(c), F.lit("")) for c in ("promo_code", "mechanic", "promo_name", "goods_name")}
    rows = dictionary.select("goods_code", *(text.alias(c) for c, text in texts.items()))
    pairs = rows.select("promo_code", "goods_code").dropna().distinct()
    for key, value in (("promo_code", "mechanic"), ("promo_code", "promo_name"), ("goods_code", "goods_name")):
        pairs = pairs.join(most_frequent(rows, key, value), key, "left")
    return pairs.select("promo_code", "goods_code", "mechanic", "promo_name", "goods_name")
