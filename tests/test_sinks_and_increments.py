from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
import pytest
from helpers import EXPORT_SCHEMA, assert_same_rows, fragment_rows, rows_of

from tillroll.operators import facts as F_
from tillroll.operators import metrics
from tillroll.plans.refresh import refresh_daily_metrics
from tillroll.sinks import tables as sinks
from tillroll.sources import xml_exports as X
from tillroll.streaming import streams


def _fresh(scratch, name):
    return str(scratch / f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, "P1", 10), (1, None, 11), (2, "P2", 12), (2, "P2", 13), (3, "P1 ", 14), (0, None, 15)]
    return spark.createDataFrame(rows, "shop bigint, promo_code string, v bigint")


def test_stage_table_replaces_content(spark, scratch, small):
    target = _fresh(scratch, "stage")
    sinks.write_stage_table(small.limit(2), target)
    back = sinks.write_stage_table(small, target)
    assert back.schema == small.schema
    assert_same_rows(rows_of(back), rows_of(small))
    assert_same_rows(rows_of(sinks.write_stage_table(small, target)), rows_of(small))


def test_write_by_shop_and_labels(spark, scratch, small):
    target = _fresh(scratch, "by_shop")
    manifest = {r.shop: (r.shop_label, r.row_count) for r in sinks.write_by_shop(small, target).collect()}
    assert manifest == {0: ("Магазин_0", 1), 1: ("Магазин_1", 2), 2: ("Магазин_2", 2), 3: ("Магазин_3", 1)}
    shop2 = sinks.read_table(spark, f"{target}/by_shop").where("shop = 2")
    assert sorted(r.v for r in shop2.collect()) == [12, 13]
    assert sinks.read_all_shops(spark, target).count() == small.count()


def test_republish_replaces_only_present_shops(spark, scratch, small):
    target = _fresh(scratch, "published")
    sinks.republish_partitions(small, target).collect()
    second = spark.createDataFrame([(2, "P9", 99), (5, "P9", 98)], small.schema)
    manifest = {r.shop: r.row_count for r in sinks.republish_partitions(second, target).collect()}
    assert manifest == {2: 1, 5: 1}
    parts = sinks.read_table(spark, f"{target}/by_shop", like=small)
    by_shop = {}
    for r in parts.collect():
        by_shop.setdefault(r.shop, []).append(r.v)
    assert sorted(by_shop[1]) == [10, 11] and by_shop[2] == [99] and by_shop[5] == [98] and by_shop[3] == [14]
    assert sorted(r.v for r in sinks.read_all_shops(spark, target).collect()) == [98, 99]


def test_write_by_promo_keeps_exact_codes(spark, scratch, small):
    target = _fresh(scratch, "by_promo")
    manifest = {r.promo_code: r.row_count for r in sinks.write_by_promo(small, target).collect()}
    assert manifest == {"P1": 1, "P1 ": 1, "P2": 2, None: 2}


def test_write_by_promo_keeps_empty_and_null_codes_apart(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), (None, 3), ("none", 4)], "promo_code string, v int")
    target = _fresh(scratch, "by_promo_empty")
    manifest = {r.promo_code: r.row_count for r in sinks.write_by_promo(rows, target).collect()}
    assert manifest == {"": 1, None: 2, "none": 1}


def test_bundle_rerun_replaces_only_its_date(spark, scratch, small):
    root = _fresh(scratch, "reports")
    first, second = dt.date(2025, 4, 29), dt.date(2025, 4, 30)
    sinks.write_bundle({"a": small, "b": small.limit(1)}, root, first).collect()
    sinks.write_bundle({"a": small.limit(3)}, root, second).collect()
    manifest = {r.dataset: (r.run_stamp, r.row_count)
                for r in sinks.write_bundle({"a": small.limit(2)}, root, second).collect()}
    assert manifest == {"a": ("30_04_2025", 2)}
    assert sinks.read_table(spark, f"{root}/29_04_2025/a").count() == 6
    assert sinks.read_table(spark, f"{root}/30_04_2025/a").count() == 2


def _by_receipt_key(spark, pos, loy, dictionary):
    lines, discounts = X.receipt_lines(pos), X.discount_lines(loy)
    kept = metrics.without_rounding(F_.build_facts(lines, discounts, dictionary))
    return metrics.shop_day_metrics_by_receipt_key(kept)


def test_refresh_over_growing_loads_matches_full_recompute(spark, scratch, data_dir):
    base = data_dir / "odd"
    pos_pd = pd.read_parquet(base / "pos_export.parquet")
    loy_pd = pd.read_parquet(base / "loyalty_export.parquet")
    dictionary = spark.read.parquet(str(base / "promo_dictionary.parquet"))
    cuts = sorted(pos_pd["loaded_at"].quantile([0.3, 0.7]).tolist())
    target = _fresh(scratch, "refresh")
    for cut in [*cuts, None, None]:
        pos = pos_pd if cut is None else pos_pd[pos_pd["loaded_at"] <= cut]
        loy = loy_pd if cut is None else loy_pd[loy_pd["loaded_at"] <= cut]
        result = refresh_daily_metrics(spark, spark.createDataFrame(pos), spark.createDataFrame(loy),
                                       dictionary, target)
    full = _by_receipt_key(spark, spark.read.parquet(str(base / "pos_export.parquet")),
                           spark.read.parquet(str(base / "loyalty_export.parquet")), dictionary)
    got = rows_of(result, ["shop", "oper_day", "shop_sales", "shop_receipts"])
    assert len(got) == len({(r[0], r[1]) for r in got})
    assert_same_rows(got, rows_of(full, ["shop", "oper_day", "shop_sales", "shop_receipts"]))


# Sales and loyalty fragments written for this test (made-up receipts).
def _sale(n, day="2025-04-29"):
    return (f'<purchase operDay="{day}+03:00" shop="1" cash="1" shift="1" number="{n}" fiscalDocNum="F{n}" '
            f'amount="{n}.00"><positions><position order="1" goodsCode="100" amount="{n}.00"/></positions></purchase>')


def _loy(n, day="2025-04-29"):
    return (f'<purchase saletime="{day}T10:00:00+03:00" shop="1" cash="1" shift="1" number="{n}">'
            f'<discount positionId="1" goodCode="100" AdvertActExternalCode="P1" quantity="1"/></purchase>')


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_landing_survives_restart_and_redelivery(spark, scratch):
    root = _fresh(scratch, "stream")
    first = fragment_rows([_sale(1), _sale(2)])
    later = fragment_rows([_sale(1), _sale(2), _sale(3), _sale(4, "2025-04-20")])
    _arrive(spark, f"{root}/in", "a", first)

    def run():
        streams.start_receipt_landing(spark, f"{root}/in/*/*.parquet", f"{root}/out", f"{root}/chk").awaitTermination()

    run()
    _arrive(spark, f"{root}/in", "b", later)
    run()
    run()
    got = sorted((r.file_offset, r.position_index) for r in streams.landed_receipt_lines(spark, f"{root}/out").collect())
    assert got == [(0, 1), (100, 1), (200, 1), (300, 1)]


def test_stream_metrics_count_late_discounts(spark, scratch):
    root = _fresh(scratch, "stream_metrics")
    dictionary = spark.createDataFrame([("P1", 100, "m", "Spring", "Milk")],
                                       "promo_code string, goods_code bigint, mechanic string, promo_name string, "
                                       "goods_name string")
    _arrive(spark, f"{root}/pos", "a", fragment_rows([_sale(1), _sale(2)]))
    _arrive(spark, f"{root}/loy", "a", fragment_rows([_loy(1)], "s1_loy.xml"))

    def run():
        streams.start_day_metrics(spark, f"{root}/pos/*/*.parquet", f"{root}/loy/*/*.parquet", dictionary,
                                  f"{root}/out", f"{root}/chk", by="promo").awaitTermination()

    run()
    before = {r.promo_name: (r.promo_sales, r.promo_receipts) for r in streams.promo_day_metrics(spark, f"{root}/out").collect()}
    _arrive(spark, f"{root}/loy", "b", fragment_rows([_loy(1), _loy(2)], "s1_loy.xml"))
    run()
    after = {r.promo_name: (r.promo_sales, r.promo_receipts) for r in streams.promo_day_metrics(spark, f"{root}/out").collect()}
    assert before["Spring"][1] == 1 and after["Spring"][1] == 2


def test_malformed_loyalty_stops_the_stream(spark, scratch):
    root = _fresh(scratch, "stream_bad")
    _arrive(spark, f"{root}/in", "a", fragment_rows(['<purchase shop="1"><discount a="1"/>'], "s1_loy.xml"))
    query = streams.start_discount_landing(spark, f"{root}/in/*/*.parquet", f"{root}/out", f"{root}/chk")
    with pytest.raises(Exception):
        query.awaitTermination()
    landed = streams.landed_discount_lines(spark, f"{root}/out")
    assert landed is None or landed.count() == 0


def test_landed_tables_keep_their_columns(spark, scratch):
    root = _fresh(scratch, "stream_cols")
    _arrive(spark, f"{root}/in", "a", fragment_rows([_loy(1)], "s1_loy.xml"))
    streams.start_discount_landing(spark, f"{root}/in/*/*.parquet", f"{root}/out", f"{root}/chk").awaitTermination()
    landed = streams.landed_discount_lines(spark, f"{root}/out")
    assert landed.columns == X.DISCOUNT_LINE_COLUMNS
    assert streams.landed_discount_lines(spark, f"{root}/out").columns == X.DISCOUNT_LINE_COLUMNS
