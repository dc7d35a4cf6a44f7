from __future__ import annotations

import datetime as dt
from decimal import Decimal

import brute_force as bf
import pytest
from helpers import EXPORT_SCHEMA, assert_same_rows, fragment_rows, read_rows, rows_of

from tillroll.plans import report
from tillroll.sources import xml_exports as X

# Fragments written by hand for these tests; shops, receipts and items are made up.
SALES = [
    '<purchase operDay="2025-04-29+03:00" shop="007" cash="1" shift="10" number="1" fiscalDocNum="F1" '
    'amount="250.00" discountAmount="50.00"><positions>'
    '<position order="1" goodsCode="100" count="2" cost="100.00" discountValue="40.00" costWithDiscount="80.00" amount="160.00"/>'
    '<position order="2" goodsCode="12.0" count="1,5" cost="NaN" discountValue="10.00" amount="90.00"/>'
    '</positions></purchase>',
    # a bare ampersand in a header attribute: repaired
    '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="10" number="2" fiscalDocNum="A & B" amount="1.00">'
    '<positions><position order="1" goodsCode="300" count="1" amount="1.00"/></positions></purchase>',
    # cut off inside a tag: rejected
    '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="10" number="3"><positions><position order="1" goodsC',
    # empty receipt: readable, no lines
    '<purchase operDay="2025-04-29+03:00" shop="2" cash="1" shift="10" number="3" fiscalDocNum="F6" amount="0.00"/>',
    # pretty-printed, a header order standing for a position without its own, an invalid day
    '\n   <purchase operDay="2025-13-40+03:00" shop="2" cash="1" shift="10" number="4" order="5">\n'
    '     <positions>\n       <position goodsCode="500" amount="45.00"/>\n'
    '       <position order="2" goodsCode="501" amount="-3.50"/>\n     </positions>\n   </purchase>\n',
    # an entity reference and a 12.5 id (not integral)
    '<purchase operDay="2025-04-29" shop="12.5" cash="1" shift="1" number="9" fiscalDocNum="X&amp;Y">'
    '<positions><position order="1" goodsCode=" 42 " amount=" 7.10 "/></positions></purchase>',
    # two purchase elements in one fragment: rejected
    '<purchase shop="1"/><purchase shop="2"/>',
]

LOYALTY = [
    '<purchase saletime="2025-04-29T09:00:00+03:00" shop="7" cash="1" shift="10" number="1"><discounts>'
    '<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="2" amount="40.00"/>'
    '<discount positionId="2" goodCode="12" AdvertActExternalCode="P1 " quantity="1" amount="6.00" card-number="c1"/>'
    '</discounts></purchase>',
    '<purchase saletime="2025-04-30T00:10:00+03:00" shop="1" cash="1" shift="10" number="2">'
    '<discount positionId="1" goodCode="300" AdvertActExternalCode="TK" quantity="1,5"/>'
    '<loyalty><discounts><discount positionId="1" goodCode="300" AdvertActExternalCode="R&amp;D" quantity="1"/>'
    '</discounts></loyalty></purchase>',
    '<purchase saletime="2025-04-29T10:00:00+03:00" shop="2" cash="1" shift="10" number="3"/>',
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = fragment_rows(SALES)
    return spark.createDataFrame(rows + rows[:2], EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def loyalty(spark):
    rows = fragment_rows(LOYALTY, "s1_loy_2025_04_29_000.xml")
    return spark.createDataFrame(rows + rows[:1], EXPORT_SCHEMA)


def _as_dicts(df):
    return [dict(zip(("file_name", "file_offset", "loaded_at", "xml"), r)) for r in rows_of(df)]


def test_salvage_status_of_built_fragments(sales):
    status = {r.file_offset: r.status for r in X.salvage_status(sales).collect()}
    assert status == {0: "ok", 100: "repaired", 200: "rejected", 300: "ok", 400: "ok", 500: "ok", 600: "rejected"}


def test_receipt_lines_typing_and_order(sales):
    lines = {(r.file_offset, r.position_index): r for r in X.receipt_lines(sales).collect()}
    assert len(lines) == 6
    first = lines[(0, 1)]
    assert first.shop == 7 and first.oper_day == dt.date(2025, 4, 29) and first.line_amount == Decimal("160.00")
    second = lines[(0, 2)]
    assert second.goods_code == 12 and second.line_qty is None and second.unit_price is None
    assert second.net_unit_price is None
    assert lines[(100, 1)].fiscal_doc == "A & B"
    pretty = lines[(400, 1)], lines[(400, 2)]
    assert pretty[0].oper_day is None and pretty[0].line_no == 5 and pretty[1].line_no == 2
    assert pretty[1].line_amount == Decimal("-3.50")
    odd = lines[(500, 1)]
    assert odd.shop is None and odd.goods_code == 42 and odd.line_amount == Decimal("7.10")
    assert odd.fiscal_doc == "X&Y"


def test_receipt_lines_match_brute_force_on_built_rows(sales):
    expected = bf.receipt_lines(_as_dicts(sales))
    cols = X.RECEIPT_LINE_COLUMNS
    assert_same_rows(rows_of(X.receipt_lines(sales), cols), [tuple(r[c] for c in cols) for r in expected])


def test_discount_lines_any_depth_in_document_order(loyalty):
    got = {(r.file_offset, r.discount_index): r for r in X.discount_lines(loyalty).collect()}
    assert set(got) == {(0, 1), (0, 2), (100, 1), (100, 2)}
    assert got[(0, 2)].promo_code == "P1 " and got[(0, 2)].card_number == "c1" and got[(0, 2)].goods_code == 12
    assert got[(100, 1)].promo_code == "TK" and got[(100, 1)].promo_qty is None
    assert got[(100, 2)].promo_code == "R&D" and got[(100, 1)].oper_day == dt.date(2025, 4, 30)


def test_malformed_loyalty_fails(spark, loyalty):
    broken = spark.createDataFrame(fragment_rows(['<purchase shop="1"><discount a="1"/>'], "s1_loy_x.xml"),
                                   EXPORT_SCHEMA)
    X.require_well_formed(loyalty)
    with pytest.raises(X.MalformedExportError):
        X.require_well_formed(loyalty.unionByName(broken))


def test_sample_tables_match_brute_force(spark, data_dir):
    pos_path = str(data_dir / "odd" / "pos_export.parquet")
    loy_path = str(data_dir / "odd" / "loyalty_export.parquet")
    pos, loy = spark.read.parquet(pos_path), spark.read.parquet(loy_path)
    pos_rows, loy_rows = read_rows(pos_path), read_rows(loy_path)

    assert_same_rows(rows_of(X.salvage_status(pos)), bf.salvage(pos_rows))
    cols = X.RECEIPT_LINE_COLUMNS
    assert_same_rows(rows_of(X.receipt_lines(pos), cols),
                     [tuple(r[c] for c in cols) for r in bf.receipt_lines(pos_rows)])
    cols = X.DISCOUNT_LINE_COLUMNS
    assert_same_rows(rows_of(X.discount_lines(loy), cols),
                     [tuple(r[c] for c in cols) for r in bf.discount_lines(loy_rows)])


# Made-up fragments in forms that are valid XML but rare in exports.
UNUSUAL_SALES = [
    # positions in two blocks, one of them empty
    '<purchase shop="1" number="1"><positions><position order="1" goodsCode="10"/></positions><positions/>'
    '<positions><position order="2" goodsCode="11"/></positions></purchase>',
    # a child whose name starts like the element's own
    '<purchase shop="1" number="2"><purchaseInfo a="1"></purchaseInfo><positions><position order="1" goodsCode="12"/>'
    '</positions></purchase>',
    # a declaration, and comments that hold tags
    '<?xml version="1.0"?><purchase shop="1" number="3"><!-- </purchase> <purchase> --><positions>'
    '<position order="1" goodsCode="13"/></positions></purchase><!-- end -->',
]


def test_unusual_but_valid_fragments_lose_no_line(spark):
    export = spark.createDataFrame([("f.xml", i, None, x) for i, x in enumerate(UNUSUAL_SALES)], EXPORT_SCHEMA)
    assert {r.status for r in X.salvage_status(export).collect()} == {"ok"}
    lines = [(r.receipt_no, r.line_no, r.goods_code, r.position_index) for r in X.receipt_lines(export).collect()]
    assert sorted(lines) == [(1, 1, 10, 1), (1, 2, 11, 2), (2, 1, 12, 1), (3, 1, 13, 1)]


def test_discounts_in_comments_and_character_data_do_not_count(spark):
    # Made up for this test.
    xml = ('<purchase shop="1" number="1"><purchaseDiscounts/><!-- <discount positionId="8"/> -->'
           '<note><![CDATA[<discount positionId="9"/>]]></note><discount positionId="1" goodCode="5"/></purchase>')
    export = spark.createDataFrame([("f.xml", 0, None, xml)], EXPORT_SCHEMA)
    X.require_well_formed(export)
    assert [(r.line_no, r.goods_code) for r in X.discount_lines(export).collect()] == [(1, 5)]


def test_texts_are_not_shuffled_to_drop_copies(spark):
    rows = [("f.xml", i, None, UNUSUAL_SALES[0]) for i in range(4)]
    unique = X.distinct_fragments(spark.createDataFrame(rows, EXPORT_SCHEMA))
    assert "Exchange" not in unique._jdf.queryExecution().executedPlan().toString()
    copied = X.distinct_fragments(spark.createDataFrame(rows + rows[:1], EXPORT_SCHEMA))
    assert sorted(r.file_offset for r in copied.collect()) == [0, 1, 2, 3]


def test_discounts_are_checked_and_typed_in_one_pass(loyalty, scratch, monkeypatch):
    written = []

    def watched(df, write=report.materialize):
        written.append(df.columns)
        return write(df)

    monkeypatch.setattr(report, "materialize", watched)
    landed = report.land_discount_lines(loyalty, f"{scratch}/landed")
    assert landed.columns == X.DISCOUNT_LINE_COLUMNS
    assert_same_rows(rows_of(landed), rows_of(X.discount_lines(loyalty)))
    assert written == [[*X.DISCOUNT_LINE_COLUMNS, "valid"]]
