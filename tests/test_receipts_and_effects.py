from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import brute_force as bf
import pytest
from helpers import EXPORT_SCHEMA, assert_same_rows, fragment_rows, read_rows, rows_of

from tillroll import jobs
from tillroll.sources import xml_exports as X


@pytest.fixture(scope="module")
def odd(data_dir):
    base = data_dir / "odd"
    return {name: read_rows(str(base / f"{name}.parquet"))
            for name in ("pos_export", "loyalty_export", "promo_dictionary")} | {"dir": str(base)}


def test_current_receipt_lines(spark, odd):
    latest, versions = {}, {}
    for r in bf.dedup(odd["pos_export"]):
        root = bf.classify(r["xml"])[1]
        if root is not None:
            h, place = root.attrib, (r["file_name"], r["file_offset"])
            key = (bf.day(h.get("operDay")), *(bf.ident(h.get(a)) for a in ("shop", "cash", "shift", "number")))
            if None not in key:
                versions[place] = key
                latest[key] = max(latest.get(key, place), place)
    expected = [tuple(line.values()) for line in bf.receipt_lines(odd["pos_export"])
                if (place := (line["file_name"], line["file_offset"])) not in versions or latest[versions[place]] == place]
    assert len(latest) < len(versions), "the sample holds receipts exported twice"
    assert_same_rows(rows_of(jobs.current_receipt_lines(spark, odd["dir"]), X.RECEIPT_LINE_COLUMNS), expected)


def test_a_version_without_positions_replaces_earlier_ones(spark, scratch):
    # Receipts written for this test.
    head = '<purchase operDay="2025-04-29+03:00" shop="1" cash="1" shift="1" number="{}"'
    line = '><positions><position order="1" goodsCode="5" amount="1.00"/></positions></purchase>'
    rows = fragment_rows([head.format(1) + line, head.format(2) + line, head.format(1) + "/>"])
    folder = str(scratch / "emptied_receipt")
    spark.createDataFrame(rows, EXPORT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/pos_export.parquet")
    first = jobs.current_receipt_lines(spark, folder)
    jobs.current_receipt_lines(spark, folder)
    assert [r.receipt_no for r in first.collect()] == [2], "an earlier result stays readable"


def test_bought_together(spark, odd):
    baskets = defaultdict(set)
    for line in bf.receipt_lines(odd["pos_export"]):
        if line["goods_code"] is not None:
            baskets[tuple(line[k] for k in bf.RECEIPT_KEY)].add(line["goods_code"])
    single = Counter(i for items in baskets.values() for i in items)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    expected = [(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()]
    assert_same_rows(rows_of(jobs.bought_together(spark, odd["dir"])), expected)


def test_plan_vs_actual(spark, odd):
    plan = spark.read.parquet(f"{odd['dir']}/promo_plan.parquet").select("PROJID", "ITEMID", "FROMDATE", "TODATE", "ITEMNAME")
    names, codes = defaultdict(set), defaultdict(set)
    for r in plan.collect():
        names[tuple(r)[:4]].add(r.ITEMNAME)
    for r in read_rows(f"{odd['dir']}/plan_promo_codes.parquet"):
        if r["PROJID"] is not None and r["promo_code"] is not None:
            codes[r["PROJID"]].add(r["promo_code"])
    by_item, on_line = defaultdict(list), defaultdict(set)
    for line in bf.receipt_lines(odd["pos_export"]):
        by_item[line["goods_code"]].append(line)
    for d in bf.discount_lines(odd["loyalty_export"]):
        on_line[tuple(d[k] for k in bf.LINE_KEY)].add(d["promo_code"])
    expected = []
    for key in names:
        project, item, start, end = key
        lines = [r for r in by_item[item] if item is not None and r["oper_day"] and start and end
                 and start.date() <= r["oper_day"] <= end.date()]
        promoted = [r for r in lines if on_line[tuple(r[k] for k in bf.LINE_KEY)] & codes[project]]
        expected.append((*key, len(codes[project]), bool(promoted),
                         *(sum((r["line_amount"] or Decimal(0) for r in rs), Decimal(0)) for rs in (promoted, lines))))
    got = jobs.plan_vs_actual(spark, odd["dir"])
    assert all(r.ITEMNAME in names[tuple(r)[:4]] for r in got.collect())
    assert_same_rows(rows_of(got.drop("ITEMNAME")), expected)


def test_promo_uplift(spark, odd):
    lines = bf.receipt_lines(odd["pos_export"])
    dictionary = [r.asDict() for r in spark.read.parquet(f"{odd['dir']}/promo_dictionary.parquet").collect()]
    facts = bf.join_dictionary(bf.join_lines_discounts(lines, bf.discount_lines(odd["loyalty_export"])), dictionary)
    days, pairs = defaultdict(set), set()
    for r in facts:
        if None not in (r["promo_code"], r["promo_name"], r["goods_code"], r["oper_day"]) \
                and r["promo_code"] not in (bf.ROUNDING_CODE, bf.TICKET_CODE):
            days[r["promo_code"]].add(r["oper_day"])
            pairs.add((r["promo_code"], r["goods_code"]))
    known = [r for r in lines if r["oper_day"]]
    whole = (max(r["oper_day"] for r in known) - min(r["oper_day"] for r in known)) + dt.timedelta(1)
    units = defaultdict(list)
    for r in known:
        units[r["goods_code"]].append((r["oper_day"], r["line_qty"] or Decimal(0)))
    expected = []
    for code, item in pairs:
        first, last = min(days[code]), max(days[code])
        ran = (last - first).days + 1
        rest = whole.days - ran
        during = float(sum(q for d, q in units[item] if first <= d <= last)) / ran
        other = float(sum(q for d, q in units[item] if not first <= d <= last)) / rest if rest else None
        expected.append((code, item, first, last, ran, rest, during, other, during / other if other and other > 0 else None))
    assert expected
    assert_same_rows(rows_of(jobs.promo_uplift(spark, odd["dir"])), expected)
