"""Loading the promotion dictionary from the workbooks it is kept in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import integral_id
from tillroll.sources.workbooks import read_workbooks, to_wide

# The workbook's column headers, by dictionary column.
HEADERS = {
    "promo_code": "AdvertActExternalCode",
    "goods_code": "goodsCode",
    "mechanic": "mechanik_of_discount",
    "promo_name": "Название акции",
    "goods_name": "Наименование товара",
}


def read_promo_dictionary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The dictionary in the first sheet of each workbook under ``paths``; other columns are ignored.

    Empty cells are NULL, and so are item codes that are not whole numbers.
    """
    wide = to_wide(read_workbooks(spark, paths), list(HEADERS.values()))
    columns = {name: F.col(f"`{header}`") for name, header in HEADERS.items()}
    columns["goods_code"] = integral_id(columns["goods_code"])
    return wide.select(*[column.alias(name) for name, column in columns.items()])
