"""Versioned tables: failed writes, partial republishing, and reuse of landed exports."""

from __future__ import annotations

import os
import uuid

import pytest
from helpers import EXPORT_SCHEMA, fragment_rows
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.sinks import tables as sinks
from tillroll.sinks import versions
from tillroll.sources import xml_exports as X


def _root(scratch) -> str:
    return str(scratch / f"versions-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("write", [sinks.write_stage_table, lambda df, root: versions.publish(df, root, partition_by="k"),
                                   lambda df, root: versions.publish(df, root, partition_by="k", keep_other_parts=True)])
def test_a_failed_write_leaves_the_old_table(spark, scratch, write):
    root = _root(scratch)
    good = spark.range(8).select("id", (F.col("id") % 2).alias("k"))
    write(good, root)
    # Some tasks write their files before another one fails.
    broken = spark.range(0, 100, 1, 8).select("id", F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.lit(0)).cast("long").alias("k"))
    with pytest.raises(Exception, match="made up"):
        write(broken, root)
    assert sorted(r.id for r in sinks.read_table(spark, root).collect()) == list(range(8))
    write(good.where("id < 3"), root)
    assert sorted(r.id for r in sinks.read_table(spark, root, like=good).collect()) == [0, 1, 2]


def test_running_readers_keep_their_version(spark, scratch):
    root = _root(scratch)
    versions.publish(spark.range(5), root)
    before = versions.read_current(spark, root)
    versions.publish(spark.range(2), root)
    assert before.count() == 5 and versions.read_current(spark, root).count() == 2


def test_parts_are_kept_over_several_versions(spark, scratch):
    root, expected = _root(scratch), {}
    for run, shops in enumerate([[1, 2, 3, None], [2], [3, 4], [2, None]]):
        versions.publish(spark.createDataFrame([(s, run) for s in shops], "shop long, run int"), root, "shop", keep_other_parts=True)
        expected |= dict.fromkeys(shops, run)
    assert {r.shop: r.run for r in versions.read_current(spark, root).collect()} == expected


def _receipt(n: int) -> str:
    """A made-up receipt of one line."""
    return (f'<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="1" number="{n}" fiscalDocNum="F{n}" amount="{n}.00">'
            f'<positions><position order="1" goodsCode="100" amount="{n}.00"/></positions></purchase>')


def test_unchanged_exports_are_parsed_once(spark, scratch, monkeypatch):
    folder = _root(scratch)

    def deliver(name: str, xmls: list[str], file: str) -> None:
        spark.createDataFrame(fragment_rows(xmls, file), EXPORT_SCHEMA).write.mode("append").parquet(f"{folder}/{name}.parquet")

    deliver("pos_export", [_receipt(1), _receipt(2)], "a.xml")
    deliver("loyalty_export", ['<purchase saletime="2025-04-29T10:00:00+03:00" shop="1" cash="1" shift="1" number="1"/>'], "b.xml")
    spark.createDataFrame([("P1", 100, "m", "Spring", "Milk")], "promo_code string, goods_code long, mechanic string, promo_name string, "
                          "goods_name string").write.parquet(f"{folder}/promo_dictionary.parquet")
    parsed = []
    for name in ("classify_sales_fragments", "parse_loyalty_fragments"):
        parse = getattr(X, name)
        monkeypatch.setattr(X, name, lambda rows, name=name, parse=parse: parsed.append(name) or parse(rows))

    def sales() -> int:
        return int(sum(r.sales for r in jobs.promo_summary(spark, folder).collect()))

    assert sales() == 3 and sorted(parsed) == ["classify_sales_fragments", "parse_loyalty_fragments"]
    assert sales() == 3 and jobs.orphan_discounts(spark, folder).count() == 0 and len(parsed) == 2
    deliver("pos_export", [_receipt(4)], "c.xml")
    assert sales() == 7 and parsed[2:] == ["classify_sales_fragments"]
    # A file written again at the same place counts as changed, even if its size stays.
    part = next(p for p in (os.path.join(f"{folder}/loyalty_export.parquet", n) for n in sorted(os.listdir(f"{folder}/loyalty_export.parquet"))) if p.endswith(".parquet"))
    os.utime(part, (1, 1))
    assert sales() == 7 and parsed[3:] == ["parse_loyalty_fragments"]


def test_small_exports_are_parsed_on_all_cores(spark):
    one_part = spark.createDataFrame(fragment_rows([_receipt(n) for n in range(200)]), EXPORT_SCHEMA).coalesce(1)
    filled = X.fragments_to_parse(one_part).select(F.spark_partition_id()).distinct().count()
    assert filled > spark.sparkContext.defaultParallelism // 2
    spread = one_part.repartition(2 * spark.sparkContext.defaultParallelism).cache()
    assert "Exchange" not in X.fragments_to_parse(spread)._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
