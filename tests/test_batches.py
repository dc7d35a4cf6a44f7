"""Tables that grow by batches: merging, repeated batches, and streams with many small loads."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path

import pytest
from helpers import EXPORT_SCHEMA, fragment_rows
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.sinks import batches
from tillroll.streaming import incremental, streams


def _root(scratch) -> str:
    return str(scratch / f"batches-{uuid.uuid4().hex[:8]}")


def _files_per_part(df) -> Counter:
    return Counter(Path(f).parent.name for f in df.inputFiles())


def test_many_batches_lie_in_few_files(spark, scratch):
    root = _root(scratch)
    for n in range(70):
        rows = spark.range(2 * n, 2 * n + 2, 1, 1).select("id", (F.col("id") % 2).alias("part"))
        assert batches.add_batch(rows, root, n, partition_by="part").count() == 2
    table = batches.read_batches(spark, root, rows.schema)
    assert sorted(r.id for r in table.collect()) == list(range(140))
    # 70 batches: one folder of 64, and the six since.
    assert _files_per_part(table) == {"part=0": 7, "part=1": 7}
    assert batches.newest_batch(spark, root) == 69


def test_a_repeated_batch_replaces_its_first_attempt(spark, scratch):
    root = _root(scratch)
    assert batches.read_batches(spark, root, spark.range(1).schema) is None and batches.newest_batch(spark, root) is None
    for n in range(9):
        batches.add_batch(spark.range(n, n + 1), root, n)
    batches.add_batch(spark.range(100, 102), root, 8)
    everything = batches.read_batches(spark, root, spark.range(1).schema)
    assert sorted(r.id for r in everything.collect()) == [*range(8), 100, 101]
    others = batches.read_batches(spark, root, spark.range(1).schema, apart_from=8)
    assert sorted(r.id for r in others.collect()) == list(range(8))
    # A new series of ids, as from a new checkpoint, replaces nothing that was merged.
    batches.add_batch(spark.range(200, 201), root, 0)
    assert batches.read_batches(spark, root, spark.range(1).schema).count() == 11


def test_a_failed_merge_loses_nothing(spark, scratch, monkeypatch):
    root = _root(scratch)
    for n in range(8):
        batches.add_batch(spark.range(n, n + 1), root, n)
    reader = batches.read_batches(spark, root, spark.range(1).schema)
    write = batches.write_folder
    attempts = []

    def fails_second(df, *args):
        attempts.append(df)
        if len(attempts) == 2:
            raise OSError("made up")
        return write(df, *args)

    monkeypatch.setattr(batches, "write_folder", fails_second)
    with pytest.raises(OSError, match="made up"):
        batches.add_batch(spark.range(8, 9), root, 8)
    batches.add_batch(spark.range(8, 9), root, 8)
    assert sorted(r.id for r in batches.read_batches(spark, root, spark.range(1).schema).collect()) == list(range(9))
    assert reader.count() == 8


def _receipt(n: int) -> str:
    """A made-up receipt of one line."""
    return (f'<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="1" number="{n}" fiscalDocNum="F{n}" amount="{n}.00">'
            f'<positions><position order="1" goodsCode="100" amount="{n}.00"/></positions></purchase>')


def test_landing_many_loads_keeps_files_few_and_redelivery_adds_nothing(spark, scratch):
    root = _root(scratch)
    receipts = spark.createDataFrame(fragment_rows([_receipt(n) for n in range(11)]), EXPORT_SCHEMA)
    for n in range(11):
        # Every load also brings the first receipt again.
        incremental.land_sales_batch(receipts.where(F.col("file_offset").isin(0, 100 * n)), root, n)
    landed = streams.landed_receipt_lines(spark, root)
    assert sorted(r.file_offset for r in landed.collect()) == [100 * n for n in range(11)]
    assert _files_per_part(landed)["oper_day=2025-04-29"] <= 4
    assert streams.landed_quarantine(spark, root).count() == 0


def _discount(n: int, shop: int) -> str:
    """A made-up discount on the line of receipt ``n``."""
    return (f'<purchase saletime="2025-04-29T10:00:00+03:00" shop="{shop}" cash="1" shift="1" number="{n}">'
            f'<discounts><discount positionId="1" goodCode="100" AdvertActExternalCode="A"/></discounts></purchase>')


def _recompute(spark, root, metric, table, lines, discounts) -> set[int]:
    """Bring the metrics up to date; returns the shops whose facts were read for it."""
    shops = set()

    def watched(kept):
        shops.update(r.shop for r in kept.select("shop").distinct().collect())
        return metric(kept)

    names = spark.createDataFrame([("A", 100, "m", "Made up", "g")], "promo_code string, goods_code long, mechanic string, promo_name string, goods_name string")
    touched = incremental.touched_shop_days(lines, discounts)
    incremental.recompute_shop_days(spark, root, touched, names, watched, table)
    return shops


def test_shop_day_metrics_are_recomputed_only_for_the_shops_of_a_batch(spark, scratch):
    root = _root(scratch)
    none = incremental.discount_lines_like(spark)
    in_two_shops = [_receipt(1), _receipt(2).replace('shop="1"', 'shop="2"'), _receipt(3).replace('shop="1"', 'shop="2"')]
    receipts = spark.createDataFrame(fragment_rows(in_two_shops), EXPORT_SCHEMA)
    metric = metrics.shop_day_metrics_by_receipt_key
    first = incremental.land_sales_batch(receipts.where("file_offset < 200"), root, 0)
    assert _recompute(spark, root, metric, streams.SHOP_DAY_TABLE, first, none) == {1, 2}
    second = incremental.land_sales_batch(receipts.where("file_offset = 200"), root, 1)
    assert _recompute(spark, root, metric, streams.SHOP_DAY_TABLE, second, none) == {2}
    assert {(r.shop, int(r.shop_sales), r.shop_receipts) for r in streams.shop_day_metrics(spark, root).collect()} == {(1, 1, 1), (2, 5, 2)}


def test_a_late_discount_changes_the_promotions_of_its_shop_only(spark, scratch):
    root = _root(scratch)
    receipts = spark.createDataFrame(fragment_rows([_receipt(1), _receipt(2).replace('shop="1"', 'shop="2"')]), EXPORT_SCHEMA)
    discounts = spark.createDataFrame(fragment_rows([_discount(1, 1), _discount(2, 2)]), EXPORT_SCHEMA)
    lines = incremental.land_sales_batch(receipts, root, 0)
    first = incremental.land_loyalty_batch(discounts.where("file_offset = 0"), root, 0)
    assert _recompute(spark, root, metrics.promo_day_metrics, streams.PROMO_DAY_TABLE, lines, first) == {1, 2}
    late = incremental.land_loyalty_batch(discounts.where("file_offset = 100"), root, 1)
    assert _recompute(spark, root, metrics.promo_day_metrics, streams.PROMO_DAY_TABLE, lines.limit(0), late) == {2}
    assert {(r.shop, r.promo_name, int(r.promo_sales)) for r in streams.promo_day_metrics(spark, root).collect()} == {(1, "Made up", 1), (2, "Made up", 2)}


def _watch_parsing(monkeypatch, name: str) -> list[tuple[int, int]]:
    """For each later call of this parser: how many fragments it gets, and in how many partitions."""
    calls, parse = [], getattr(incremental.X, name)

    def watched(fragments):
        calls.append((fragments.count(), fragments.rdd.getNumPartitions()))
        return parse(fragments)

    monkeypatch.setattr(incremental.X, name, watched)
    return calls


def test_new_receipts_are_parsed_on_all_cores_and_landed_ones_not_again(spark, scratch, monkeypatch):
    root = _root(scratch)
    receipts = spark.createDataFrame(fragment_rows([_receipt(n) for n in range(3)]), EXPORT_SCHEMA).coalesce(1)
    # These lines were landed without a list of fragments.
    batches.add_batch(incremental.X.receipt_lines(receipts.where("file_offset = 0")), f"{root}/{incremental.LINES}", 0, partition_by="oper_day")
    calls = _watch_parsing(monkeypatch, "classify_sales_fragments")
    assert incremental.land_sales_batch(receipts.where("file_offset < 200"), root, 1).count() == 1
    assert incremental.land_sales_batch(receipts, root, 2).count() == 1
    assert calls == [(1, spark.sparkContext.defaultParallelism)] * 2


def test_new_discounts_are_parsed_on_all_cores_and_landed_ones_not_again(spark, scratch, monkeypatch):
    root = _root(scratch)
    discounts = spark.createDataFrame(fragment_rows([_discount(n, 1) for n in range(2)]), EXPORT_SCHEMA).coalesce(1)
    calls = _watch_parsing(monkeypatch, "parse_loyalty_fragments")
    assert incremental.land_loyalty_batch(discounts.where("file_offset = 0"), root, 0).count() == 1
    assert incremental.land_loyalty_batch(discounts, root, 1).count() == 1
    assert calls == [(1, spark.sparkContext.defaultParallelism)] * 2


def _watch_tables(monkeypatch) -> list[list[str]]:
    """The columns of each intermediate table that is written from now on."""
    written = []
    for module in (incremental, incremental.X):
        def watched(df, *args, write=module.materialize):
            written.append(df.columns)
            return write(df, *args)

        monkeypatch.setattr(module, "materialize", watched)
    return written


def test_receipts_delivered_twice_in_a_batch_are_parsed_from_one_pass(spark, scratch, monkeypatch):
    receipts = spark.createDataFrame(fragment_rows([_receipt(n) for n in range(2)]), EXPORT_SCHEMA)
    written = _watch_tables(monkeypatch)
    assert incremental.land_sales_batch(receipts.union(receipts), _root(scratch), 0).count() == 2
    assert len(written) == 1


def test_discounts_are_landed_without_a_second_copy_of_their_text(spark, scratch, monkeypatch):
    discounts = spark.createDataFrame(fragment_rows([_discount(n, 1) for n in range(2)]), EXPORT_SCHEMA)
    written = _watch_tables(monkeypatch)
    assert incremental.land_loyalty_batch(discounts.union(discounts), _root(scratch), 0).count() == 2
    assert len(written) == 1 and "xml" not in written[0]
