"""Divided turnover, names over time, baskets, late files, plan checks and the clean dictionary, by plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as bf
import pytest
from helpers import assert_same_rows, read_rows, rows_of

from tillroll import jobs
from tillroll.operators import plan_checks

ZERO = Decimal(0)


def table(spark, base, name):
    return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]


def current_versions(fragments):
    """The receipt lines of the latest version of each receipt."""
    latest, keys = {}, {}
    for r in fragments:
        root = bf.classify(r["xml"])[1]
        if root is not None:
            h, place = root.attrib, (r["file_name"], r["file_offset"])
            key = (bf.day(h.get("operDay")), *(bf.ident(h.get(a)) for a in ("shop", "cash", "shift", "number")))
            if None not in key:
                keys[place] = key
                latest[key] = max(latest.get(key, place), place)
    return [line for line in bf.receipt_lines(fragments)
            if (place := (line["file_name"], line["file_offset"])) not in keys or latest[keys[place]] == place]


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    base = str(data_dir / "odd")
    fragments = table(spark, base, "pos_export")
    loyalty = read_rows(f"{base}/loyalty_export.parquet")
    discounts = bf.discount_lines(loyalty)
    amounts = [bf.num(d.get("amount"), 2) for r in bf.dedup(loyalty) for d in bf.parse_purchase(r["xml"].strip()).iter("discount")]
    by_line = defaultdict(list)
    for d, amount in zip(discounts, amounts, strict=True):
        by_line[tuple(d[k] for k in bf.LINE_KEY)].append((d["promo_code"], abs(amount or ZERO)))
    return {"dir": base, "fragments": fragments, "discounts": discounts, "by_line": by_line,
            "lines": current_versions(bf.dedup(fragments))}


def line_key(line):
    return tuple(line[k] for k in bf.LINE_KEY)


def receipt_key(line):
    return tuple(line[k] for k in bf.RECEIPT_KEY)


def test_apportioned_promo_turnover(spark, odd):
    lines, sales, discount = Counter(), defaultdict(float), defaultdict(float)
    for line in odd["lines"]:
        found = [(c, a) for c, a in odd["by_line"][line_key(line)] if c != bf.ROUNDING_CODE] or [(None, ZERO)]
        whole = sum(a for _, a in found)
        for code in {c for c, _ in found}:
            lines[code] += 1
        for code, amount in found:
            part = float(amount / whole) if whole else 1 / len(found)
            sales[code] += part * float(line["line_amount"] or 0)
            discount[code] += part * float(line["line_discount"] or 0)
    got = {r.promo_code: r for r in jobs.apportioned_promo_turnover(spark, odd["dir"]).collect()}
    assert {c: r.lines for c, r in got.items()} == lines
    assert {c: r.sales for c, r in got.items()} == pytest.approx(sales)
    assert {c: r.discount for c, r in got.items()} == pytest.approx(discount)
    assert sum(r.sales for r in got.values()) == pytest.approx(float(sum(r["line_amount"] or 0 for r in odd["lines"])))


def test_promo_sales_by_valid_name(spark, odd):
    periods = table(spark, odd["dir"], "promo_name_periods")

    def name_on(code, day):
        held = [p for p in periods if p["promo_code"] == code and day is not None
                and (p["valid_from"] or day) <= day <= (p["valid_to"] or day)]
        order = [(-(p["valid_from"] or dt.date.min).toordinal(), p["promo_name"] is None, p["promo_name"] or "",
                  p["mechanic"] is None, p["mechanic"] or "", p["promo_name"], p["mechanic"]) for p in held]
        return min(order, key=lambda o: o[:5])[5:] if order else (None, None)

    rows = defaultdict(list)
    for line in odd["lines"]:
        for code in {c for c, _ in odd["by_line"][line_key(line)]} - {None, bf.ROUNDING_CODE}:
            rows[(code, *name_on(code, line["oper_day"]))].append(line)
    expected = []
    for key, lines in rows.items():
        days = [r["oper_day"] for r in lines if r["oper_day"]]
        expected.append((*key, min(days, default=None), max(days, default=None), len({receipt_key(r) for r in lines}),
                         sum((r["line_amount"] or ZERO for r in lines), ZERO)))
    assert expected
    assert_same_rows(rows_of(jobs.promo_sales_by_valid_name(spark, odd["dir"])), expected)


def test_promo_basket_value(spark, odd):
    total, amount, codes = defaultdict(Decimal), defaultdict(Decimal), defaultdict(set)
    for line in odd["lines"]:
        receipt, item = receipt_key(line), line["goods_code"]
        total[receipt] += line["line_amount"] or ZERO
        amount[receipt, item] += line["line_amount"] or ZERO
        codes[receipt, item] |= {c for c, _ in odd["by_line"][line_key(line)]} - {None, bf.ROUNDING_CODE, bf.TICKET_CODE}
    promoted, others = defaultdict(list), defaultdict(list)
    for (receipt, item), own in amount.items():
        for code in codes[receipt, item] if item is not None else ():
            promoted[code, item].append(total[receipt] - own)
        if not codes[receipt, item]:
            others[item].append(total[receipt] - own)

    def mean(values):
        return float(sum(values)) / len(values) if values else None

    expected = [(*key, len(rest), mean(rest), len(others[key[1]]), mean(others[key[1]])) for key, rest in promoted.items()]
    assert expected
    assert_same_rows(rows_of(jobs.promo_basket_value(spark, odd["dir"])), expected)


def test_turnover_as_known(spark, odd):
    first_load = {}
    for r in odd["fragments"]:
        place = (r["file_name"], r["file_offset"])
        first_load[place] = min(first_load.get(place, r["loaded_at"]), r["loaded_at"])
    fragments = bf.dedup(odd["fragments"])
    loaded = [first_load[r["file_name"], r["file_offset"]].date() for r in fragments]
    arrivals = defaultdict(set)
    for r, load_day in zip(fragments, loaded):
        root = bf.classify(r["xml"])[1]
        if root is not None and (day := bf.day(root.attrib.get("operDay"))):
            arrivals[load_day].add(day)
    expected, final = [], {}
    for load_day in sorted(arrivals):
        known = defaultdict(list)
        for line in current_versions([r for r, d in zip(fragments, loaded) if d <= load_day]):
            known[line["oper_day"]].append(line)
        for day in arrivals[load_day]:
            final[day] = sum((r["line_amount"] or ZERO for r in known[day]), ZERO)
            expected.append((day, load_day, len({receipt_key(r) for r in known[day]}), final[day]))
    expected = [(*e, float(e[3]) / float(final[e[0]]) if final[e[0]] > 0 else None) for e in expected]
    assert len(expected) > len(final), "some files of the sample arrive late"
    assert_same_rows(rows_of(jobs.turnover_as_known(spark, odd["dir"])), expected)


def planned(plan):
    return {(r["PROJID"], r["ITEMID"], r["FROMDATE"].date(), r["TODATE"].date()) for r in plan
            if r["FROMDATE"] and r["TODATE"] and r["FROMDATE"].date() <= r["TODATE"].date()}


def test_plan_conflicts(spark):
    # A plan made up for this test: projects that touch, overlap twice, follow each other, repeat, or end before they start.
    def row(project, item, start, end, channel):
        return {"PROJID": project, "ITEMID": item, "SALECHANELID": channel,
                "FROMDATE": dt.datetime(2025, 4, start, 8), "TODATE": dt.datetime(2025, 4, end, 1)}

    plan = [row("A", 1, 1, 5, "x"), row("A", 1, 1, 5, "x"), row("B", 1, 5, 9, "y"), row("A", 1, 8, 20, "z"), row("C", 1, 10, 12, "z"),
            row("C", 1, 21, 25, "x"), row("a", 2, 1, 5, "x"), row("B", 2, 6, 9, "x"), row("C", 2, 9, 3, "x"), row("B", 3, 1, 2, "x")]
    channels = defaultdict(set)
    for r in plan:
        channels[r["PROJID"], r["ITEMID"]].add(r["SALECHANELID"])
    expected = {(item, a, b, max(start, start_b), min(end, end_b), bool(channels[a, item] & channels[b, item]))
                for a, item, start, end in planned(plan) for b, item_b, start_b, end_b in planned(plan)
                if item == item_b and a < b and start <= end_b and start_b <= end}
    assert expected
    assert_same_rows(rows_of(plan_checks.plan_conflicts(spark.createDataFrame(plan))), expected)


def test_off_plan_discounts(spark, odd):
    codes = defaultdict(set)
    for r in table(spark, odd["dir"], "plan_promo_codes"):
        codes[r["PROJID"]].add(r["promo_code"])
    periods = defaultdict(set)
    for project, item, start, end in planned(table(spark, odd["dir"], "promo_plan")):
        for code in codes[project] - {None, bf.ROUNDING_CODE, bf.TICKET_CODE}:
            periods[code, item].add((start, end))
    given = Counter((d["shop"], d["oper_day"], d["promo_code"], d["goods_code"]) for d in odd["discounts"] if d["oper_day"])
    expected = []
    for key, n in given.items():
        day = key[1]
        off = [max((day - end).days, 0) or min((day - start).days, 0) for start, end in periods[key[2:]]]
        if off and 0 not in off:
            expected.append((*key, n, min(off, key=lambda days: (abs(days), -days))))
    assert expected
    assert_same_rows(rows_of(jobs.off_plan_discounts(spark, odd["dir"])), expected)


def test_clean_dictionary(spark, odd):
    rows = [{k: (v.strip(" ") or None) if isinstance(v, str) else v for k, v in r.items()}
            for r in table(spark, odd["dir"], "promo_dictionary")]
    counts = defaultdict(Counter)
    for r in rows:
        for key, value in (("promo_code", "mechanic"), ("promo_code", "promo_name"), ("goods_code", "goods_name")):
            if r[key] is not None and r[value] is not None:
                counts[value, r[key]][r[value]] += 1

    def usual(value, key):
        found = counts[value, key]
        return min(found, key=lambda v: (-found[v], v)) if found else None

    expected = [(code, item, usual("mechanic", code), usual("promo_name", code), usual("goods_name", item))
                for code, item in {(r["promo_code"], r["goods_code"]) for r in rows} if code is not None and item is not None]
    assert_same_rows(rows_of(jobs.clean_dictionary(spark, odd["dir"])), expected)
