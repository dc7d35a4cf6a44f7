"""Landing the point-of-sale and loyalty XML exports as typed tables.

Both exports arrive as one row per ``<purchase>`` fragment with the columns
``file_name, file_offset, loaded_at, xml``. Retried loads repeat whole rows, so a
fragment is identified by ``(file_name, file_offset)`` and counted once.

Parsing uses Spark's built-in ``from_xml`` with a declared all-text schema, so it
runs in the JVM, splits with the input and needs no Python worker. Every value
is an XML attribute; typing happens afterwards with the helpers in
``tillroll.functions.parsing``.

The sales export is read leniently: a bare ``&`` is repaired and a fragment that
still cannot be read is quarantined whole, costing only that receipt. The loyalty
export is read strictly: any malformed fragment fails the landing job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import (
    MONEY,
    QUANTITY,
    business_day,
    has_bare_ampersand,
    integral_id,
    plain_decimal,
    repair_bare_ampersands,
    strip_space,
)
from tillroll.session import materialize

FRAGMENT_ID = ("file_name", "file_offset")
# Keys of repeated fragments are broadcast up to this size, and joined by shuffle beyond it.
REPEATED_KEYS_BROADCAST_BYTES = 32 << 20
CORRUPT = "_corrupt_record"
XML_OPTIONS = {"attributePrefix": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "ignoreSurroundingSpaces": "false"}


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Attributes of a sales <position>, in the order the landed table lists them.
POSITION_ATTRS = ["order", "goodsCode", "count", "cost", "discountValue", "costWithDiscount", "amount",
                  "nds", "ndsSum", "barCode", "departNumber", "dateCommit", "insertType"]
SALE_HEADER_ATTRS = ["operDay", "shop", "cash", "shift", "number", "fiscalDocNum", "amount",
                     "discountAmount", "order"]
SALE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in SALE_HEADER_ATTRS]
    + [T.StructField("positions", T.ArrayType(T.StructType([
        T.StructField("position", T.ArrayType(_text_struct(POSITION_ATTRS)))]))),
       T.StructField(CORRUPT, T.StringType())])

LOYALTY_HEADER_ATTRS = ["saletime", "shop", "cash", "shift", "number"]
LOYALTY_SCHEMA = _text_struct(LOYALTY_HEADER_ATTRS + [CORRUPT])
DISCOUNT_ATTRS = ["positionId", "goodCode", "AdvertActExternalCode", "quantity", "amount", "AdvertActGUID",
                  "card-number", "advertType", "isDiscountPurchase", "AdvertActDiscountType"]
DISCOUNT_SCHEMA = _text_struct(DISCOUNT_ATTRS)

# One <discount> start tag at any depth; quoted attribute values may hold '>'.
DISCOUNT_TAG = r"""<discount(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>"""
# Comments, CDATA sections and declarations: they hold no data, but may hold text that looks like it.
MARKUP_SECTIONS = r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>|<\?[\s\S]*?\?>"
# The fragment starts with a <purchase> start tag and ends with its end tag.
PURCHASE_START_AT_HEAD = r"^<purchase[\s/>]"
PURCHASE_END_AT_TAIL = r"^purchase\s*>$"

RECEIPT_LINE_COLUMNS = [
    "oper_day", "shop", "till", "shift", "receipt_no", "fiscal_doc", "receipt_total", "receipt_discount",
    "line_no", "goods_code", "line_qty", "unit_price", "line_discount", "net_unit_price", "line_amount",
    "vat_rate", "vat_amount", "bar_code", "depart_number", "date_commit", "insert_type",
    "file_name", "file_offset", "position_index"]
DISCOUNT_LINE_COLUMNS = [
    "oper_day", "shop", "till", "shift", "receipt_no", "line_no", "goods_code", "promo_code", "promo_qty",
    "advert_guid", "card_number", "advert_type", "is_discount_purchase", "discount_type",
    "file_name", "file_offset", "discount_index"]
QUARANTINE_COLUMNS = ["file_name", "file_offset", "xml"]


def distinct_fragments(export: DataFrame) -> DataFrame:
    """One row per ``(file_name, file_offset)``.

    Rows sharing that key are exact copies (retried loads). The repeated keys are found from the two
    key columns alone, and only rows with such a key are shuffled with their text to drop the
    copies. When nothing is repeated, or few keys are, no other text moves before it is parsed.
    """
    rows = export.select(*FRAGMENT_ID, "xml")
    repeated = materialize(rows.groupBy(*FRAGMENT_ID).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*FRAGMENT_ID))
    size = repeated.agg(F.sum(F.octet_length("file_name") + 64)).first()[0]
    if size is None:
        return rows
    if size <= REPEATED_KEYS_BROADCAST_BYTES:
        repeated = F.broadcast(repeated)
    once = rows.join(repeated, list(FRAGMENT_ID), "left_anti")
    return once.union(rows.join(repeated, list(FRAGMENT_ID), "left_semi").distinct())


def fragments_to_parse(export: DataFrame) -> DataFrame:
    """:func:`distinct_fragments`, spread over all cores."""
    return spread_over_cores(distinct_fragments(export), export)


def spread_over_cores(fragments: DataFrame, export: DataFrame) -> DataFrame:
    """``fragments`` of ``export``, dealt to all cores if the export lies in fewer partitions than there are cores.

    Small exports are often a single row group, which one task would parse alone. Large ones stay where they are.
    """
    cores = export.sparkSession.sparkContext.defaultParallelism
    filled = export.select(F.spark_partition_id().alias("part")).distinct().count()
    return fragments.repartition(cores, *FRAGMENT_ID) if filled < cores else fragments


def parsed_once(parse: Column) -> Column:
    """Evaluate ``parse`` exactly once per row.

    The optimizer may copy a deterministic expression into every filter and
    field extraction that reads its result, which for ``from_xml`` means parsing
    the same text many times. Exploding a one-element array makes the parse a
    generator output, which is computed once and never copied.
    """
    return F.explode(F.array(parse))


def _markup_free(text: Column) -> Column:
    """The text without comments, CDATA sections and declarations, trimmed."""
    marked = text.contains("<!") | text.contains("<?")
    return F.when(marked, strip_space(F.regexp_replace(text, MARKUP_SECTIONS, ""))).otherwise(text)


def _single_purchase(x: Column) -> Column:
    """The trimmed, markup-free text holds exactly one <purchase> element and nothing after it.

    Together with a successful parse of the first element this rejects a second
    root element or trailing content. Plain searches settle most fragments; only
    those with other elements named like ``purchase...`` are searched for the full name.
    """
    head_ok = F.substring(x, 1, 10).rlike(PURCHASE_START_AT_HEAD)
    opened_once = (F.locate("<purchase", x, 2) == 0) | (F.regexp_count(x, F.lit(r"<purchase[\s/>]")) == 1)
    last = F.substring_index(x, "</", -1)
    first_end_is_last = F.locate("</purchase", x) == F.length(x) - F.length(last) - 1
    closed = last.rlike(PURCHASE_END_AT_TAIL) & (first_end_is_last | (F.regexp_count(x, F.lit(r"</purchase\s*>")) == 1))
    self_closed = x.endswith("/>") & (F.locate("<", x, 2) == 0)
    return head_ok & opened_once & (closed | self_closed)


def _positions(purchase: Column) -> Column:
    """The positions of all ``<positions>`` blocks, in document order."""
    blocks = F.filter(purchase["positions"]["position"], lambda block: block.isNotNull())
    return F.flatten(blocks)


def classify_sales_fragments(fragments: DataFrame) -> DataFrame:
    """Parse each sales fragment once, repairing bare ampersands where needed.

    Adds ``status`` ('ok', 'repaired' or 'rejected') and ``purchase``, the parsed
    element (NULL when rejected). Each fragment is parsed exactly once: as
    written, or after repair when it holds a bare ``&`` outside comments and CDATA sections.
    """
    text = _markup_free(strip_space(F.col("xml")))
    staged = fragments.select("*", text.alias("_text")).select(
        "*", has_bare_ampersand(F.col("_text")).alias("_repair"))
    source = F.when(F.col("_repair"), repair_bare_ampersands(F.col("_text"))).otherwise(F.col("_text"))
    parsed = staged.select("*", parsed_once(F.from_xml(source, SALE_SCHEMA, XML_OPTIONS)).alias("_parsed"))
    readable = F.col(f"_parsed.{CORRUPT}").isNull() & _single_purchase(F.col("_text"))
    status = F.when(readable & ~F.col("_repair"), "ok").when(readable, "repaired").otherwise("rejected")
    return parsed.select(*fragments.columns, status.alias("status"),
                         F.when(readable, F.col("_parsed")).alias("purchase"))


def salvage_status(export: DataFrame) -> DataFrame:
    """One row per distinct sales fragment: ``file_name, file_offset, status``."""
    return classify_sales_fragments(distinct_fragments(export)).select("file_name", "file_offset", "status")


def _typed_line_columns(h: Column, p: Column) -> list[Column]:
    return [
        business_day(h.operDay).alias("oper_day"),
        integral_id(h.shop).alias("shop"),
        integral_id(h.cash).alias("till"),
        integral_id(h.shift).alias("shift"),
        integral_id(h.number).alias("receipt_no"),
        h.fiscalDocNum.alias("fiscal_doc"),
        plain_decimal(h.amount, MONEY).alias("receipt_total"),
        plain_decimal(h.discountAmount, MONEY).alias("receipt_discount"),
        integral_id(F.coalesce(p.order, h.order)).alias("line_no"),
        integral_id(p.goodsCode).alias("goods_code"),
        plain_decimal(p["count"], QUANTITY).alias("line_qty"),
        plain_decimal(p.cost, MONEY).alias("unit_price"),
        plain_decimal(p.discountValue, MONEY).alias("line_discount"),
        plain_decimal(p.costWithDiscount, MONEY).alias("net_unit_price"),
        plain_decimal(p.amount, MONEY).alias("line_amount"),
        plain_decimal(p.nds, MONEY).alias("vat_rate"),
        plain_decimal(p.ndsSum, MONEY).alias("vat_amount"),
        p.barCode.alias("bar_code"),
        p.departNumber.alias("depart_number"),
        p.dateCommit.alias("date_commit"),
        p.insertType.alias("insert_type"),
        F.col("file_name"),
        F.col("file_offset"),
        (F.col("pos") + 1).cast("int").alias("position_index"),
    ]


def receipt_lines_from_classified(classified: DataFrame) -> DataFrame:
    """Explode readable purchases to one typed row per position, in document order.

    The header is repeated on every line; a position's own ``order`` wins over a
    header ``order``. A purchase without positions yields no line.
    """
    exploded = classified.where(F.col("status") != "rejected").select(
        "file_name", "file_offset", "purchase", F.posexplode(_positions(F.col("purchase"))).alias("pos", "p"))
    return exploded.select(*_typed_line_columns(F.col("purchase"), F.col("p")))


def receipt_version_rows(classified: DataFrame) -> DataFrame:
    """As :func:`receipt_lines_from_classified`, but a purchase without positions gives one row.

    That row has the receipt's header and a NULL ``position_index``.
    """
    exploded = classified.where(F.col("status") != "rejected").select(
        "file_name", "file_offset", "purchase", F.posexplode_outer(_positions(F.col("purchase"))).alias("pos", "p"))
    return exploded.select(*_typed_line_columns(F.col("purchase"), F.col("p")))


def sales_landing_rows(classified: DataFrame) -> DataFrame:
    """Typed lines and rejected fragments of one parse, as one flat table.

    Readable purchases give one row per position (``status`` ok or repaired,
    ``xml`` NULL); each rejected fragment gives one row with its ``xml`` and NULL
    line columns. Flat rows are cheap to keep in memory while the lines and the
    quarantine are written from them, unlike the nested parsed elements.
    """
    positions = F.when(F.col("status") != "rejected", _positions(F.col("purchase")))
    exploded = classified.select("file_name", "file_offset", "status", "purchase",
                                 F.when(F.col("status") == "rejected", F.col("xml")).alias("xml"),
                                 F.posexplode_outer(positions).alias("pos", "p"))
    kept = exploded.where(F.col("pos").isNotNull() | (F.col("status") == "rejected"))
    return kept.select(*_typed_line_columns(F.col("purchase"), F.col("p")), "status", "xml")


def lines_of_landing_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") != "rejected").select(*RECEIPT_LINE_COLUMNS)


def quarantine_of_landing_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def quarantined_fragments(classified: DataFrame) -> DataFrame:
    """The fragments that could not be read even after repair, with their text."""
    return classified.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def receipt_lines(export: DataFrame) -> DataFrame:
    """Typed receipt lines of a sales export (readable fragments only)."""
    return receipt_lines_from_classified(classify_sales_fragments(distinct_fragments(export)))


def parse_loyalty_fragments(fragments: DataFrame) -> DataFrame:
    """Parse loyalty fragments; adds ``purchase`` and ``valid`` (exactly one element)."""
    x = _markup_free(strip_space(F.col("xml")))
    parsed = fragments.select("*", x.alias("_text"), parsed_once(F.from_xml(x, LOYALTY_SCHEMA, XML_OPTIONS)).alias("purchase"))
    valid = _single_purchase(F.col("_text")) & F.col(f"purchase.{CORRUPT}").isNull()
    return parsed.select("*", valid.alias("valid"))


def malformed_loyalty_fragments(export: DataFrame) -> DataFrame:
    """Loyalty fragments that are not exactly one well-formed purchase element."""
    return parse_loyalty_fragments(distinct_fragments(export)).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def loyalty_landing_rows(parsed: DataFrame, given: bool = False) -> DataFrame:
    """One typed row per ``<discount>`` at any depth below the purchase, and one for each fragment without any.

    Discount start tags are cut out in document order and each is read with
    ``from_xml`` as a self-contained element, so entity references decode as in
    the whole document. The discount's own ``amount`` is dropped unless ``given``
    asks for it, in a column of that name. ``valid`` tells whether the fragment is well-formed, so that
    one parse serves both the strictness check and the discounts.
    """
    tags = F.regexp_extract_all(F.col("_text"), F.lit(DISCOUNT_TAG), F.lit(0))
    exploded = parsed.select("file_name", "file_offset", "purchase", "valid", F.posexplode_outer(tags).alias("pos", "tag"))
    as_element = F.regexp_replace(F.col("tag"), r"\s*/?>$", "/>")
    with_discount = exploded.select("*", F.from_xml(as_element, DISCOUNT_SCHEMA, XML_OPTIONS).alias("d"))
    h = F.col("purchase")
    d = F.col("d")
    return with_discount.select(
        business_day(h.saletime).alias("oper_day"),
        integral_id(h.shop).alias("shop"),
        integral_id(h.cash).alias("till"),
        integral_id(h.shift).alias("shift"),
        integral_id(h.number).alias("receipt_no"),
        integral_id(d.positionId).alias("line_no"),
        integral_id(d.goodCode).alias("goods_code"),
        d.AdvertActExternalCode.alias("promo_code"),
        plain_decimal(d.quantity, QUANTITY).alias("promo_qty"),
        d.AdvertActGUID.alias("advert_guid"),
        d["card-number"].alias("card_number"),
        d.advertType.alias("advert_type"),
        d.isDiscountPurchase.alias("is_discount_purchase"),
        d.AdvertActDiscountType.alias("discount_type"),
        "file_name",
        "file_offset",
        (F.col("pos") + 1).cast("int").alias("discount_index"),
        *([plain_decimal(d.amount, MONEY).alias("given")] if given else []),
        "valid",
    )


def discounts_of_landing_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("discount_index").isNotNull()).drop("valid")


def discount_lines_from_parsed(parsed: DataFrame, given: bool = False) -> DataFrame:
    """The discounts of :func:`loyalty_landing_rows`."""
    return discounts_of_landing_rows(loyalty_landing_rows(parsed, given))


def discount_lines(export: DataFrame) -> DataFrame:
    """Typed discount lines of a loyalty export, without the strictness check.

    Callers that must fail on malformed input use :func:`require_well_formed` on
    the same export first (the landing job does).
    """
    return discount_lines_from_parsed(parse_loyalty_fragments(distinct_fragments(export)))


class MalformedExportError(ValueError):
    """Raised when a strictly read export holds a fragment that does not parse."""


def require_well_formed(export: DataFrame) -> None:
    """Fail when any loyalty fragment is malformed, naming the first one found."""
    require_valid(parse_loyalty_fragments(distinct_fragments(export)))


def require_valid(parsed: DataFrame) -> None:
    """Fail when any already parsed loyalty fragment is not a single purchase element."""
    bad = parsed.where(~F.col("valid")).select("file_name", "file_offset").take(1)
    if bad:
        raise MalformedExportError(
            f"malformed loyalty fragment in {bad[0]['file_name']} at offset {bad[0]['file_offset']}")
