from __future__ import annotations

from decimal import Decimal

import brute_force as bf
import pytest
from helpers import EXPORT_SCHEMA, assert_same_rows, fragment_rows, read_rows, rows_of

from tillroll.config import BY_CODE, ReportConfig
from tillroll.operators import facts as F_
from tillroll.operators import metrics, present, rankings, summaries
from tillroll.sources import xml_exports as X


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    base = data_dir / "odd"
    pos_rows = read_rows(str(base / "pos_export.parquet"))
    loy_rows = read_rows(str(base / "loyalty_export.parquet"))
    dict_df = spark.read.parquet(str(base / "promo_dictionary.parquet"))
    dictionary = [r.asDict() for r in dict_df.collect()]
    lines = X.receipt_lines(spark.read.parquet(str(base / "pos_export.parquet"))).checkpoint()
    discounts = X.discount_lines(spark.read.parquet(str(base / "loyalty_export.parquet"))).checkpoint()
    facts = F_.build_facts(lines, discounts, dict_df).checkpoint()
    enriched = metrics.enrich_facts(facts).checkpoint()
    b_lines, b_disc = bf.receipt_lines(pos_rows), bf.discount_lines(loy_rows)
    b_facts = bf.join_dictionary(bf.join_lines_discounts(b_lines, b_disc), dictionary)
    return dict(lines=lines, discounts=discounts, facts=facts, enriched=enriched, dictionary=dict_df,
                b_lines=b_lines, b_disc=b_disc, b_facts=b_facts, b_enriched=bf.enrich(b_facts))


def test_facts_match(odd):
    cols = F_.FACT_COLUMNS
    assert_same_rows(rows_of(odd["facts"], cols), [tuple(r[c] for c in cols) for r in odd["b_facts"]])


def test_day_metrics_match(odd):
    kept = metrics.without_rounding(odd["facts"])
    b_kept = bf.excluding(odd["b_facts"], "promo_name", bf.ROUNDING)
    assert_same_rows(rows_of(metrics.item_day_metrics(kept)), [k + v for k, v in bf.item_day(b_kept).items()])
    assert_same_rows(rows_of(metrics.promo_day_metrics(kept)), [k + v for k, v in bf.promo_day(b_kept).items()])
    assert_same_rows(rows_of(metrics.shop_day_metrics(metrics.first_row_per_receipt(kept))),
                     [k + v for k, v in bf.shop_day(b_kept).items()])
    assert_same_rows(rows_of(metrics.shop_day_metrics_by_receipt_key(kept)),
                     [k + v for k, v in bf.shop_day_by_receipt_key(b_kept).items()])
    firsts = bf.first_rows(b_kept)
    assert_same_rows(rows_of(metrics.first_row_per_receipt(kept)),
                     [tuple(r[c] for c in metrics.FIRST_ROW_COLUMNS) for r in firsts.values()])


def test_enriched_rows_match(odd):
    cols = F_.FACT_COLUMNS + metrics.ENRICHMENT
    assert_same_rows(rows_of(odd["enriched"], cols), [tuple(r[c] for c in cols) for r in odd["b_enriched"]])


def test_enrichment_keeps_one_row_per_kept_fact(odd):
    kept = metrics.without_rounding(odd["facts"])
    assert odd["enriched"].count() == kept.count()


def test_summaries_match(odd):
    e, be = odd["enriched"], odd["b_enriched"]
    assert_same_rows(rows_of(summaries.promo_summary(e)), [k + v for k, v in bf.promo_summary(be).items()])
    assert_same_rows(rows_of(summaries.promo_summary_lines_once(e)),
                     [k + v for k, v in bf.promo_summary_lines_once(be).items()])
    assert_same_rows(rows_of(summaries.product_summary(e)),
                     [(k,) + v for k, v in bf.product_summary(be).items()])
    series = bf.promo_series(be)
    assert_same_rows(rows_of(summaries.promo_series(e)), [(k,) + v for k, v in series.items()])


def test_summary_is_sorted_nulls_first(odd):
    keys = [(r.promo_name, r.mechanic) for r in summaries.promo_summary(odd["enriched"]).collect()]
    as_sortable = [tuple(bf._null_first(v) for v in k) for k in keys]
    assert keys[0][0] is None and as_sortable == sorted(as_sortable)


def test_rankings_match(odd):
    e, be = odd["enriched"], odd["b_enriched"]
    series = bf.promo_series(be)
    assert rows_of(rankings.top_by_receipts(summaries.receipts_by_promo(e))) == bf.top(series, 1, 10)
    assert rows_of(rankings.top_by_discount(summaries.discount_by_promo(e))) == bf.top(series, 2, 10)
    shares = summaries.with_turnover_share(summaries.sales_by_promo(e))
    b_shares = bf.turnover_share(series)
    assert_same_rows(rows_of(shares, ["promo_name", "share"]), list(b_shares.items()))
    top = rows_of(rankings.top_by_share(shares))
    expected = bf.top({k: (v,) for k, v in b_shares.items() if v is not None}, 0, 15)
    assert [(r[0], r[1]) for r in top] == [(r[0], r[1]) for r in expected]
    assert abs(sum(float(r[3][:-1]) for r in top) - 100) < 1


def test_shares_sum_to_one(odd):
    shares = summaries.with_turnover_share(summaries.sales_by_promo(odd["enriched"]))
    assert abs(sum(r.share for r in shares.collect()) - 1.0) < 1e-9


def test_by_code_realisation_matches(odd):
    joined = F_.join_lines_discounts(odd["lines"], odd["discounts"])
    enriched = metrics.enrich_facts(joined, BY_CODE)
    b_joined = bf.join_lines_discounts(odd["b_lines"], odd["b_disc"])
    b_enriched = bf.enrich(b_joined, key="promo_code", rounding=bf.ROUNDING_CODE)
    real = bf.realisation(b_enriched)
    assert_same_rows(rows_of(summaries.item_price_realisation(enriched)), [(k,) + v for k, v in real.items()])
    top = rows_of(rankings.top_items_by_realisation(summaries.item_price_realisation(enriched)))
    ordered = sorted(((k, v[2]) for k, v in real.items() if v[2] is not None), key=lambda kv: (-kv[1], kv[0]))
    assert [(r[1], r[2]) for r in top] == ordered[:10]


# The worked example: receipts, discounts and dictionary rows made up for this test.
EXAMPLE_SALES = [
    '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="10" number="1" fiscalDocNum="F1" amount="250.00" discountAmount="50.00"><positions>'
    '<position order="1" goodsCode="100" count="2" cost="100.00" discountValue="40.00" costWithDiscount="80.00" amount="160.00"/>'
    '<position order="2" goodsCode="200" count="1" cost="100.00" discountValue="10.00" costWithDiscount="90.00" amount="90.00"/>'
    '</positions></purchase>',
    '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="10" number="2" fiscalDocNum="F2" amount="129.50" discountAmount="20.20"><positions>'
    '<position order="1" goodsCode="100" count="1" cost="100.00" discountValue="20.00" costWithDiscount="80.00" amount="80.00"/>'
    '<position order="2" goodsCode="300" count="1" cost="49.70" discountValue="0.20" costWithDiscount="49.50" amount="49.50"/>'
    '</positions></purchase>',
    '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="10" number="3" fiscalDocNum="F3" amount="60.00" discountAmount="0.00"><positions>'
    '<position order="1" goodsCode="400" count="3" cost="20.00" discountValue="0.00" costWithDiscount="20.00" amount="60.00"/>'
    '</positions></purchase>',
    '<purchase operDay="2025-04-29+03:00" shop="2" cash="1" shift="10" number="1" fiscalDocNum="F1" amount="80.00" discountAmount="20.00"><positions>'
    '<position order="1" goodsCode="100" count="1" cost="100.00" discountValue="20.00" costWithDiscount="80.00" amount="80.00"/>'
    '</positions></purchase>',
    '<purchase operDay="2025-04-29+03:00" shop="2" cash="1" shift="10" number="2" fiscalDocNum="F5" amount="45.00" discountAmount="5.00"><positions>'
    '<position order="1" goodsCode="500" count="1" cost="50.00" discountValue="5.00" costWithDiscount="45.00" amount="45.00"/>'
    '</positions></purchase>',
    '<purchase operDay="2025-04-29+03:00" shop="2" cash="1" shift="10" number="3" fiscalDocNum="F6" amount="0.00" discountAmount="0.00"/>',
]
EXAMPLE_LOYALTY = [
    '<purchase saletime="2025-04-29T09:00:00+03:00" shop="1" cash="1" shift="10" number="1"><discounts>'
    '<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="2" amount="40.00"/>'
    '<discount positionId="2" goodCode="200" AdvertActExternalCode="P1" quantity="1" amount="6.00"/>'
    '<discount positionId="2" goodCode="200" AdvertActExternalCode="TK" quantity="1" amount="4.00"/>'
    '</discounts></purchase>',
    '<purchase saletime="2025-04-29T10:00:00+03:00" shop="1" cash="1" shift="10" number="2"><discounts>'
    '<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="1" amount="20.00"/>'
    '<discount positionId="2" goodCode="300" AdvertActExternalCode="RND" quantity="1" amount="0.20"/>'
    '</discounts></purchase>',
    '<purchase saletime="2025-04-29T11:00:00+03:00" shop="2" cash="1" shift="10" number="1">'
    '<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="1" amount="20.00"/></purchase>',
    '<purchase saletime="2025-04-29T12:00:00+03:00" shop="2" cash="1" shift="10" number="2">'
    '<discount positionId="1" goodCode="500" AdvertActExternalCode="PX" quantity="1" amount="5.00"/></purchase>',
    '<purchase saletime="2025-04-29T13:00:00+03:00" shop="2" cash="1" shift="10" number="9">'
    '<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="1" amount="20.00"/></purchase>',
]
EXAMPLE_DICTIONARY = [("P1", 100, "percent", "Spring", "Milk"), ("P1", 200, "percent", "Spring", "Bread"),
                      ("TK", 200, "coupon", "Ticket", "Bread"), ("RND", 300, "rounding", "Rounding", "Tea")]
EXAMPLE_CFG = ReportConfig(rounding="Rounding", ticket="Ticket")


@pytest.fixture(scope="module")
def example(spark):
    sales = spark.createDataFrame(fragment_rows(EXAMPLE_SALES), EXPORT_SCHEMA)
    loyalty = spark.createDataFrame(fragment_rows(EXAMPLE_LOYALTY, "s1_loy.xml"), EXPORT_SCHEMA)
    dictionary = spark.createDataFrame(EXAMPLE_DICTIONARY, "promo_code string, goods_code bigint, mechanic string, "
                                                           "promo_name string, goods_name string")
    lines, discounts = X.receipt_lines(sales), X.discount_lines(loyalty)
    facts = F_.build_facts(lines, discounts, dictionary).cache()
    return dict(lines=lines, discounts=discounts, facts=facts, enriched=metrics.enrich_facts(facts, EXAMPLE_CFG).cache())


def test_example_counts(example):
    assert example["lines"].count() == 7
    assert example["discounts"].count() == 8
    assert example["facts"].count() == 8
    assert example["enriched"].count() == 7


def test_example_promo_summary(example):
    got = {r.promo_name: (r.sales, r.receipts, r.discount) for r in summaries.promo_summary(example["enriched"]).collect()}
    assert got == {"Spring": (Decimal("410.00"), 2, Decimal("90.00")), "Ticket": (Decimal("90.00"), 1, Decimal("10.00")),
                   None: (Decimal("105.00"), 2, Decimal("5.00"))}


def test_example_item_and_shop_metrics(example):
    kept = metrics.without_rounding(example["facts"], EXAMPLE_CFG)
    items = {(r.shop, r.goods_code): (r.item_sales, r.item_receipts, r.item_discount, r.item_qty)
             for r in metrics.item_day_metrics(kept).collect()}
    assert items[(1, 200)] == (Decimal("180.00"), 1, Decimal("20.00"), Decimal("2.000"))
    assert items[(1, 400)] == (Decimal("60.00"), 1, Decimal("0.00"), Decimal("0.000"))
    shops = {r.shop: (r.shop_sales, r.shop_receipts)
             for r in metrics.shop_day_metrics(metrics.first_row_per_receipt(kept)).collect()}
    assert shops == {1: (Decimal("439.50"), 3), 2: (Decimal("45.00"), 1)}
    by_key = {r.shop: (r.shop_sales, r.shop_receipts) for r in metrics.shop_day_metrics_by_receipt_key(kept).collect()}
    assert by_key == {1: (Decimal("439.50"), 3), 2: (Decimal("125.00"), 2)}


def test_example_ratios(example):
    e = {(r.shop, r.goods_code, r.promo_name): r for r in example["enriched"].collect()}
    assert e[(1, 100, "Spring")].promo_share_of_shop == pytest.approx(0.750853, abs=1e-6)
    assert e[(1, 200, "Ticket")].item_share_of_promo == pytest.approx(2.0)
    assert e[(2, 100, "Spring")].promo_share_of_shop == pytest.approx(1.777778, abs=1e-6)
    assert e[(1, 400, None)].promo_share_of_shop == 0.0


def test_example_product_summary_rounds_half_even(example):
    got = {r.goods_name: (r.sales, r.qty, r.avg_price, r.avg_discount_share)
           for r in summaries.product_summary(example["enriched"]).collect()}
    assert got["Milk"] == (Decimal("320.00"), Decimal("4.000"), 80.0, 0.25)
    assert got["Bread"] == (Decimal("180.00"), Decimal("2.000"), 90.0, 0.11)
    assert got[None] == (Decimal("105.00"), Decimal("1.000"), 22.5, 0.06)


def test_example_rankings(example):
    cfg = EXAMPLE_CFG
    shares = summaries.with_turnover_share(summaries.sales_by_promo(example["enriched"], cfg))
    top = rows_of(rankings.top_by_share(shares))
    assert [(r[0], r[1]) for r in top] == [(1, "Spring"), (2, None)]
    assert top[0][2] == pytest.approx(0.796117, abs=1e-6) and top[0][3] == "79.6%"
    receipts = rows_of(rankings.top_by_receipts(summaries.receipts_by_promo(example["enriched"], cfg)))
    assert receipts == [(1, None, 2), (2, "Spring", 2)]


def test_example_detail_labels(example):
    detail = present.detail_report(example["enriched"])
    assert detail.columns == present.DETAIL_COLUMNS
    unpromoted = [r for r in detail.collect() if r.goods_code == 400][0]
    assert (unpromoted.promo_name, unpromoted.goods_name, unpromoted.mechanic) == \
        ("Без акции", "Товар без акции", "Механика не указана")
    assert unpromoted.oper_day == "29-04-2025"


def test_rounding_removed_before_join_keeps_the_sale(spark, example):
    dictionary = spark.createDataFrame(EXAMPLE_DICTIONARY, "promo_code string, goods_code bigint, mechanic string, "
                                                           "promo_name string, goods_name string")
    facts = F_.build_facts_without_rounding(example["lines"], example["discounts"], dictionary, code="RND")
    tea = [r for r in facts.collect() if r.goods_code == 300]
    assert len(tea) == 1 and tea[0].promo_code is None and tea[0].line_amount == Decimal("49.50")


def test_display_labels_rename_present_columns_only(example):
    detail = present.with_display_labels(present.detail_report(example["enriched"]), present.DETAIL_LABELS)
    assert detail.columns == list(present.DETAIL_LABELS.values())
    summary = present.with_display_labels(summaries.promo_summary(example["enriched"]).drop("mechanic"),
                                          present.PROMO_SUMMARY_LABELS)
    assert summary.columns == ["Код акции", "Сумма продаж по акции", "Число чеков", "Общая сумма скидок"]


def test_percent_label_is_null_when_kept_shares_sum_to_zero(spark):
    shares = spark.createDataFrame([("A", 0.0), ("B", 0.0)], "promo_name string, share double")
    assert [r.percent_label for r in rankings.top_by_share(shares).collect()] == [None, None]
