from __future__ import annotations

import csv
import io
from collections import defaultdict

import brute_force as bf
import pytest
from helpers import assert_same_rows, read_rows, rows_of
from pyspark.sql import functions as F

from tillroll.operators import diagnostics, metrics, summaries
from tillroll.operators import facts as F_
from tillroll.session import materialize
from tillroll.sources import xml_exports as X
from tillroll.sources.contacts import parse_contact_lines


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    base = data_dir / "odd"
    pos_rows = read_rows(str(base / "pos_export.parquet"))
    loy_rows = read_rows(str(base / "loyalty_export.parquet"))
    dict_df = spark.read.parquet(str(base / "promo_dictionary.parquet"))
    lines = X.receipt_lines(spark.read.parquet(str(base / "pos_export.parquet"))).cache()
    discounts = X.discount_lines(spark.read.parquet(str(base / "loyalty_export.parquet"))).cache()
    facts = F_.build_facts(lines, discounts, dict_df).cache()
    b_lines, b_disc = bf.receipt_lines(pos_rows), bf.discount_lines(loy_rows)
    dictionary = [r.asDict() for r in dict_df.collect()]
    b_facts = bf.join_dictionary(bf.join_lines_discounts(b_lines, b_disc), dictionary)
    return dict(lines=lines, discounts=discounts, facts=facts, dictionary=dict_df, b_lines=b_lines,
                b_disc=b_disc, b_facts=b_facts, b_dict=dictionary)


def test_orphan_discounts(odd):
    line_keys = {tuple(r[k] for k in bf.LINE_KEY) for r in odd["b_lines"]}
    receipts = {tuple(r[k] for k in bf.RECEIPT_KEY) for r in odd["b_lines"]}
    expected = [tuple(d[c] for c in X.DISCOUNT_LINE_COLUMNS) + (tuple(d[k] for k in bf.RECEIPT_KEY) in receipts,)
                for d in odd["b_disc"] if tuple(d[k] for k in bf.LINE_KEY) not in line_keys]
    got = diagnostics.orphan_discounts(odd["lines"], odd["discounts"])
    assert expected, "the sample holds orphan discounts"
    assert_same_rows(rows_of(got), expected)


def test_unlisted_promo_codes(odd):
    pairs = {(d["goods_code"], d["promo_code"]) for d in odd["b_dict"]}
    acc = defaultdict(lambda: [0, 0])
    for r in odd["b_facts"]:
        if r["promo_code"] is not None and (r["goods_code"], r["promo_code"]) not in pairs:
            a = acc[(r["promo_code"], r["goods_code"])]
            a[0] += 1
            a[1] += r["line_amount"] or 0
    got = diagnostics.unlisted_promo_codes(odd["facts"], odd["dictionary"])
    assert_same_rows(rows_of(got), [k + tuple(v) for k, v in acc.items()])


def test_fiscal_doc_collisions(odd):
    receipts = defaultdict(set)
    for r in odd["b_lines"]:
        if r["fiscal_doc"] is not None:
            receipts[r["fiscal_doc"]].add(tuple(r[k] for k in bf.RECEIPT_KEY))
    expected = [(doc, len(keys), len({k[1] for k in keys} - {None}), len({k[0] for k in keys} - {None}))
                for doc, keys in receipts.items() if len(keys) > 1]
    assert_same_rows(rows_of(diagnostics.fiscal_doc_collisions(odd["lines"])), expected)


def test_promo_period_counts_and_filters(odd):
    kept = metrics.without_rounding(odd["facts"])
    b_kept = [r for r in bf.excluding(odd["b_facts"], "promo_name", bf.ROUNDING)
              if r["promo_name"] is not None and r["oper_day"] is not None]
    groups = defaultdict(list)
    for r in b_kept:
        groups[r["promo_name"]].append(r)
    expected = [(k, len({r["goods_code"] for r in rs} - {None}), len({r["fiscal_doc"] for r in rs} - {None}),
                 min(r["oper_day"] for r in rs), max(r["oper_day"] for r in rs)) for k, rs in groups.items()]
    assert_same_rows(rows_of(summaries.promo_period_counts(kept)), expected)
    days = sorted({r["oper_day"] for r in b_kept})
    lo, hi = days[3], days[10]
    window = summaries.promo_period_counts(kept, lo, hi).collect()
    assert all(lo <= r.first_day <= r.last_day <= hi for r in window)


def test_approximate_receipts_within_five_percent(odd):
    kept = metrics.without_rounding(odd["facts"])
    sketches = materialize(summaries.daily_receipt_sketches(kept))
    days = sorted(r.oper_day for r in sketches.select("oper_day").distinct().collect() if r.oper_day)
    for period in ((None, None), (days[3], days[20])):
        rows = kept.where(F.col("oper_day").between(*period)) if period[0] else kept
        exact = {r.promo_name: r.receipts for r in summaries.receipts_by_promo(rows).collect()}
        approx = {r.promo_name: r.receipts_estimate for r in summaries.approx_receipts_by_promo(sketches, *period).collect()}
        assert exact.keys() == approx.keys()
        assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


# Contact export lines written for this test; the people and numbers are made up.
CONTACT_LINES = [
    '\ufeff"ID";"Имя";"Телефон";"Телефон";"Комментарий";',
    '"1";"Анна";"+7 (000) 111-22-33";"";"две;части";',
    '"2";"Борис";"";"+7 (000) 444-55-66";"строка',
    'продолжение ""в кавычках""";',
    '"3";"  Вера  ";"";"";"";',
]


def _python_csv(lines_by_file):
    out = []
    for name, lines in lines_by_file.items():
        text = "\n".join(lines)
        if text.startswith("\ufeff"):
            text = text[1:]
        records = list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        header = records[0][:-1] if records[0] and records[0][-1] == "" else records[0]
        for i, rec in enumerate(records[1:], start=1):
            if rec and rec[-1] == "":
                rec = rec[:-1]
            for j, v in enumerate(rec, start=1):
                out.append((name, i, j, header[j - 1] if j <= len(header) else None, v))
    return out


def test_contacts_parse_built_lines(spark):
    rows = [("crm_contacts_t.csv", i, line) for i, line in enumerate(CONTACT_LINES, start=1)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = rows_of(parse_contact_lines(df))
    assert_same_rows(got, _python_csv({"crm_contacts_t.csv": CONTACT_LINES}))
    values = {(r[1], r[2]): r[4] for r in got}
    assert values[(1, 5)] == "две;части"
    assert values[(2, 5)] == 'строка\nпродолжение "в кавычках"'
    assert values[(3, 2)] == "  Вера  " and values[(3, 3)] == ""


def test_contacts_parse_sample_table(spark, data_dir):
    path = str(data_dir / "odd" / "crm_contact_lines.parquet")
    by_file = defaultdict(list)
    for r in sorted(read_rows(path), key=lambda r: (r["file_name"], r["line_no"])):
        by_file[r["file_name"]].append(r["line"])
    assert_same_rows(rows_of(parse_contact_lines(spark.read.parquet(path))), _python_csv(by_file))


def test_prefix_sum_spans_chunks(spark):
    from tillroll.sources.contacts import prefix_sum

    df = spark.range(1, 101).selectExpr("'f' as part", "id as pos", "id % 3 as v")
    got = {r.pos: r.s for r in prefix_sum(df, "part", "pos", "v", "s", chunk=7).collect()}
    running = 0
    for i in range(1, 101):
        running += i % 3
        assert got[i] == running


def test_receipt_total_mismatch(odd):
    per = defaultdict(list)
    for r in odd["b_lines"]:
        per[(r["file_name"], r["file_offset"])].append(r)
    expected = []
    for (name, offset), rs in per.items():
        total = rs[0]["receipt_total"]
        amounts = [r["line_amount"] for r in rs if r["line_amount"] is not None]
        lines_total = sum(amounts) if amounts else None
        if total != lines_total:
            diff = None if total is None or lines_total is None else total - lines_total
            expected.append(tuple(rs[0][k] for k in bf.RECEIPT_KEY) + (rs[0]["fiscal_doc"], name, offset, total,
                                                                      lines_total, diff, len(rs)))
    assert_same_rows(rows_of(diagnostics.receipt_total_mismatch(odd["lines"])), expected)


def test_after_midnight_discounts(odd):
    import datetime as dt

    line_keys = {tuple(r[k] for k in bf.LINE_KEY) for r in odd["b_lines"]}
    receipts = {tuple(r[k] for k in bf.RECEIPT_KEY) for r in odd["b_lines"]}
    by_key = defaultdict(list)
    for r in odd["b_lines"]:
        by_key[tuple(r[k] for k in bf.LINE_KEY)].append(r)
    expected = []
    for d in odd["b_disc"]:
        key = tuple(d[k] for k in bf.LINE_KEY)
        if key in line_keys or tuple(d[k] for k in bf.RECEIPT_KEY) in receipts or d["oper_day"] is None:
            continue
        shifted = (d["oper_day"] - dt.timedelta(days=1),) + key[1:]
        for line in by_key.get(shifted, []):
            expected.append((d["oper_day"], shifted[0], d["shop"], d["till"], d["shift"], d["receipt_no"],
                             d["line_no"], d["goods_code"], d["promo_code"], d["promo_qty"], d["file_name"],
                             d["file_offset"], d["discount_index"], line["fiscal_doc"], line["file_name"],
                             line["file_offset"], line["position_index"], line["line_amount"], line["line_discount"]))
    assert expected, "the sample holds sales after midnight"
    assert_same_rows(rows_of(diagnostics.after_midnight_discounts(odd["lines"], odd["discounts"])), expected)


def test_card_day_metrics(odd):
    kept = [r for r in bf.excluding(odd["b_facts"], "promo_name", bf.ROUNDING)
            if r["card_number"] is not None and r["oper_day"] is not None]
    lines = {}
    for r in kept:
        lines[(r["card_number"], r["oper_day"], r["file_name"], r["file_offset"], r["position_index"])] = r
    groups = defaultdict(list)
    for (card, day, *_), r in lines.items():
        groups[(card, day)].append(r)
    expected = [(card, day, len({tuple(r[k] for k in bf.RECEIPT_KEY) for r in rs}), len(rs),
                 sum((r["line_amount"] or 0) for r in rs), sum((r["line_discount"] or 0) for r in rs))
                for (card, day), rs in groups.items()]
    assert expected, "the sample holds loyalty cards"
    kept_df = metrics.without_rounding(odd["facts"])
    assert_same_rows(rows_of(summaries.card_day_metrics(kept_df)), expected)


def test_promo_daily_trend(odd):
    kept = [r for r in bf.excluding(odd["b_facts"], "promo_name", bf.ROUNDING)
            if r["promo_name"] is not None and r["oper_day"] is not None]
    groups = defaultdict(list)
    for r in kept:
        groups[(r["promo_name"], r["oper_day"])].append(r)
    expected = [k + (sum((r["line_amount"] or 0) for r in rs), len({r["fiscal_doc"] for r in rs} - {None}),
                     sum((r["line_discount"] or 0) for r in rs)) for k, rs in groups.items()]
    assert_same_rows(rows_of(summaries.promo_daily_trend(metrics.without_rounding(odd["facts"]))), expected)


def test_head_rows_are_the_first_rows_in_file_order(spark, data_dir):
    import pandas as pd

    from tillroll.operators.promo_plan import head_rows, profile_table

    path = str(data_dir / "sf0.01" / "promo_plan.parquet")
    first = pd.read_parquet(path).head(37)
    got = head_rows(spark.read.parquet(path), 37).select("RECID", "RECID44").collect()
    assert [(r.RECID, r.RECID44) for r in got] == list(zip(first["RECID"], first["RECID44"]))
    profile = {r.column_name: (r.non_null, r.total_rows) for r in profile_table(head_rows(spark.read.parquet(path), 37)).collect()}
    assert profile["PROJID"] == (37, 37)
    assert profile["NAME17"][0] == int(first["NAME17"].notna().sum())
