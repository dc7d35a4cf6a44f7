"""Report views of the enriched rows: the detail sheet, slices and filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import LABEL_NO_ITEM_NAME, LABEL_NO_MECHANIC, LABEL_NO_PROMO
from tillroll.functions.parsing import display_day

# The detail sheet's 24 columns, in display order.
DETAIL_COLUMNS = [
    "oper_day", "shop", "promo_name", "mechanic", "fiscal_doc", "receipt_total", "goods_code", "goods_name",
    "line_qty", "unit_price", "line_discount", "net_unit_price", "line_amount", "item_sales", "item_receipts",
    "item_qty", "promo_sales", "promo_receipts", "shop_sales", "shop_receipts", "discount_share",
    "promo_share_of_shop", "item_share_of_promo", "avg_promo_price"]

# The draft report's cleaned detail of promoted lines, keyed by promotion code.
PROMOTED_LINE_COLUMNS = [
    "oper_day", "shop", "till", "receipt_total", "receipt_discount", "goods_code", "line_qty", "unit_price",
    "line_discount", "net_unit_price", "line_amount", "promo_code", "item_sales", "item_receipts", "item_qty",
    "promo_sales", "promo_receipts", "shop_sales", "shop_receipts", "discount_share", "promo_share_of_shop",
    "item_share_of_promo", "avg_promo_price"]


# Business labels shown as column headers of the report sheets (Russian), by our
# column names, in display order: the detail sheet, then the two summaries.
DETAIL_LABELS = {
    "oper_day": "Дата",
    "shop": "Магазин",
    "promo_name": "Наименование акции",
    "mechanic": "Механика акции",
    "fiscal_doc": "Номер чека",
    "receipt_total": "Сумма чека",
    "goods_code": "ID Товара:",
    "goods_name": "Наименование товара",
    "line_qty": "Количество товара в чеке",
    "unit_price": "Цена товара (ВЦ) в чеке",
    "line_discount": "Размер скидки на товар в чеке",
    "net_unit_price": "Цена товара со скидкой в чеке",
    "line_amount": "Итого товар со скидкой в чеке",
    "item_sales": "Итого проданного товара, руб",
    "item_receipts": "Всего чеков товара, шт",
    "item_qty": "Количество проданного товара, шт",
    "promo_sales": "Сумма продаж акции,руб",
    "promo_receipts": "Всего чеков акции, шт",
    "shop_sales": "Сумма продаж магазина,руб",
    "shop_receipts": "Всего чеков магазин",
    "discount_share": "Доля скидки в цене товара",
    "promo_share_of_shop": "Доля продаж всех товаров акции",
    "item_share_of_promo": "Доля продаж товара в акции",
    "avg_promo_price": "Средняя цена товара акции",
}
PROMO_SUMMARY_LABELS = {
    "promo_name": "Код акции",
    "mechanic": "Механика акции",
    "sales": "Сумма продаж по акции",
    "receipts": "Число чеков",
    "discount": "Общая сумма скидок",
}
PRODUCT_SUMMARY_LABELS = {
    "goods_name": "Наименование товара",
    "sales": "Сумма продаж по товару",
    "qty": "Количество проданного",
    "avg_price": "Средняя цена",
    "avg_discount_share": "Доля скидки (%)",
}


def with_display_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename columns to their business labels for display; absent columns are ignored.

    This is the last step before a table is shown or exported: the labels are
    for people, the column names are for code.
    """
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def detail_report(enriched: DataFrame) -> DataFrame:
    """The detail sheet: 24 columns, the day as dd-MM-yyyy, missing names labelled."""
    labelled = {
        "oper_day": display_day(F.col("oper_day")),
        "goods_name": F.coalesce("goods_name", F.lit(LABEL_NO_ITEM_NAME)),
        "promo_name": F.coalesce("promo_name", F.lit(LABEL_NO_PROMO)),
        "mechanic": F.coalesce("mechanic", F.lit(LABEL_NO_MECHANIC)),
    }
    return enriched.select(*[labelled[c].alias(c) if c in labelled else F.col(c) for c in DETAIL_COLUMNS])


def promoted_lines_only(enriched_by_code: DataFrame) -> DataFrame:
    """By-code enriched rows that carry a promotion code, technical columns dropped."""
    code = F.col("promo_code")
    return enriched_by_code.where(code.isNotNull() & (code != "0")).select(*PROMOTED_LINE_COLUMNS)


def shop_slice(enriched: DataFrame, shop: int) -> DataFrame:
    """The enriched rows of one shop, as shown on its sheet."""
    return enriched.where(F.col("shop") == F.lit(shop).cast("bigint"))


def filter_by_promo_type(enriched: DataFrame, mechanics: Iterable[str]) -> DataFrame:
    """Rows whose mechanic is exactly one of ``mechanics``; NULL never matches."""
    return enriched.where(F.col("mechanic").isin(list(mechanics)))


def distinct_shops(enriched: DataFrame) -> DataFrame:
    return enriched.select("shop").distinct()
