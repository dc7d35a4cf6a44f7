"""Views of the promotion plan export and a column profile of any table.

The plan holds one row per project x journal x rule x item x placement. The views
reduce it to projects, project items and their offers. An item's offer row is
the first of its rows by (JOURNALID, LINE, LINENUM, RECID44), NULL first, taken
with a ``min`` over a struct so it is an ordinary partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFER_ORDER = ("JOURNALID", "LINE", "LINENUM", "RECID44")
PROJECT_ITEM = ("PROJID", "ITEMNAME")
# An "n+1" multi-buy: a number, a plus and the number 1, spaces allowed between.
MULTI_BUY = r"[0-9]+\s*\+\s*1(?![0-9])"


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-NULL count and total rows.

    All counts come from a single aggregate pass; the result is unpivoted to one
    row per column and ordered by position.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    meta = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return (counts.select(F.explode(F.array(*meta)).alias("m"), F.col("__rows").alias("total_rows"))
            .select("m.position", "m.column_name", "m.data_type", "m.non_null", "total_rows")
            .orderBy("position"))


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in file order (file path, then row position in the file).

    A bare ``limit`` does not mean "first"; this orders by where each row is
    stored, a top-n that keeps at most ``n`` rows per partition.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    return located.orderBy("__file", "__row").limit(n).drop("__file", "__row")


def plan_project_items(plan: DataFrame) -> DataFrame:
    cols = ["PROJID", "TODATE", "FROMDATE", "ITEMBUYERGROUPID", "SALECHANELID", "PROJGROUPID", "JOURNALID",
            "ITEMNAME"]
    return plan.select(*cols).distinct()


def offer_rows(plan: DataFrame, payload: list[str]) -> DataFrame:
    """Per (PROJID, ITEMNAME), the ``payload`` columns of its offer row."""
    order = [F.col(c).alias(f"__order{i}") for i, c in enumerate(OFFER_ORDER)]
    first = F.min(F.struct(*order, *payload)).alias("o")
    return plan.groupBy(*PROJECT_ITEM).agg(first).select(*PROJECT_ITEM, *[F.col(f"o.{c}").alias(c) for c in payload])


def _no_limit(c: str):
    return F.when(F.col(c) != 0, F.col(c)).cast("bigint")


def plan_item_offers(plan: DataFrame) -> DataFrame:
    """One offer line per project item: offer text with rule name, limits and value."""
    o = offer_rows(plan, ["JOURNALID", "DESCRIPTION", "NAME17", "QTYLOWEST", "QTYHIGHEST", "VALUE"])
    text = F.when(F.col("NAME17").isNotNull(), F.concat_ws(" ", "DESCRIPTION", "NAME17")).otherwise(F.col("DESCRIPTION"))
    return o.select(*PROJECT_ITEM, "JOURNALID", "DESCRIPTION", "NAME17", text.alias("offer_text"),
                    _no_limit("QTYLOWEST").alias("qty_lowest"), _no_limit("QTYHIGHEST").alias("qty_highest"),
                    F.col("VALUE").cast("double").alias("value"))


def _previous_price(description, retail_price):
    multi = F.coalesce(description.rlike(MULTI_BUY), F.lit(False))
    price = F.format_string("%.2f", retail_price)
    return multi, F.when(multi, description).otherwise(F.when(retail_price.isNotNull(), price))


def plan_previous_price(plan: DataFrame) -> DataFrame:
    """Per project item: the offer text for n+1 multi-buys, else the previous retail price."""
    o = offer_rows(plan, ["DESCRIPTION", "RETAILDISCPRICE"])
    multi, prev = _previous_price(F.col("DESCRIPTION"), F.col("RETAILDISCPRICE"))
    return o.select(*PROJECT_ITEM, multi.alias("multi_buy"), prev.alias("previous_price"))


def plan_item_placements(plan: DataFrame) -> DataFrame:
    """Per project item: its distinct placement codes, sorted and joined with ', '.

    Placements are first made distinct per item, so the list holds one entry
    per placement the item really has.
    """
    distinct = plan.select(*PROJECT_ITEM, "PROMOPLACEID35").distinct()
    agg = distinct.groupBy(*PROJECT_ITEM).agg(F.collect_list("PROMOPLACEID35").alias("p"))
    return agg.select(*PROJECT_ITEM, F.array_join(F.array_sort("p"), ", ").alias("placements"),
                      F.size("p").cast("bigint").alias("placement_count"))


def plan_project_overview(plan: DataFrame) -> DataFrame:
    keys = ["PROJID", "PROJGROUPID", "FROMDATE", "TODATE", "ITEMBUYERGROUPID", "SALECHANELID"]
    return plan.groupBy(*keys).agg(F.count_distinct("ITEMNAME").alias("item_count"))


def plan_calendar(plan: DataFrame, as_of) -> DataFrame:
    """Per project period: days until the start, inclusive duration, start weekday (Mon=0)."""
    start = F.to_date("FROMDATE")
    end = F.to_date("TODATE")
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return plan.select("PROJID", "FROMDATE", "TODATE").distinct().select(
        "PROJID", "FROMDATE", "TODATE",
        F.datediff(start, as_of_col).cast("int").alias("days_to_start"),
        (F.datediff(end, start) + 1).cast("int").alias("duration_days"),
        F.weekday(start).cast("int").alias("start_weekday"))


def plan_project_detail(plan: DataFrame, projid: str) -> DataFrame:
    """The item list of one project, from each item's offer row."""
    rows = plan.where(F.col("PROJID") == F.lit(projid))
    o = offer_rows(rows, ["FROMDATE3", "QTYLOWEST", "QTYHIGHEST", "DESCRIPTION", "VALUE", "RETAILDISCPRICE"])
    _, prev = _previous_price(F.col("DESCRIPTION"), F.col("RETAILDISCPRICE"))
    placements = plan_item_placements(rows).select("ITEMNAME", "placements")
    detail = o.select(
        "ITEMNAME",
        F.to_date("FROMDATE3").alias("start_date"),
        F.weekday(F.to_date("FROMDATE3")).cast("int").alias("start_weekday"),
        _no_limit("QTYLOWEST").alias("qty_lowest"), _no_limit("QTYHIGHEST").alias("qty_highest"),
        F.col("DESCRIPTION").alias("offer_type"), F.col("VALUE").cast("double").alias("promo_price"),
        prev.alias("previous_price"))
    return detail.join(placements, "ITEMNAME", "left")
