"""A plain-Python statement of what the report queries return, for small inputs.

Everything here works row by row on Python lists with the standard XML parser,
independently of the Spark implementation, so the tests can compare the two.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ROUNDING = "Округление суммы чека до 0,50 руб наличный расчёт"
TICKET = "Скидка по Билету Докупателя"
ROUNDING_CODE = "SR10_59320322"
TICKET_CODE = "SR10_1485"

_BARE_AMP = re.compile(r"&(?!(?:[A-Za-z_][A-Za-z0-9._-]*|#[0-9]+|#x[0-9A-Fa-f]+);)")
_PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_INTEGRAL = re.compile(r"[+-]?[0-9]+(\.0*)?")
_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LONG_MAX = 2**63 - 1


def dedup(rows, key=("file_name", "file_offset")):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def parse_purchase(text):
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    return root if root.tag == "purchase" else None


def classify(xml):
    text = xml.strip()
    root = parse_purchase(text)
    if root is not None:
        return "ok", root
    root = parse_purchase(_BARE_AMP.sub("&amp;", text))
    if root is not None:
        return "repaired", root
    return "rejected", None


def num(s, places):
    if s is None:
        return None
    t = s.strip()
    if not _PLAIN.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (18 - places) else None


def ident(s):
    if s is None:
        return None
    t = s.strip()
    if not _INTEGRAL.fullmatch(t):
        return None
    v = int(t.split(".")[0])
    return v if -LONG_MAX - 1 <= v <= LONG_MAX else None


def day(s):
    if s is None or not _DAY.fullmatch(s[:10]):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def salvage(pos_rows):
    return [(r["file_name"], r["file_offset"], classify(r["xml"])[0]) for r in dedup(pos_rows)]


def receipt_lines(pos_rows):
    out = []
    for r in dedup(pos_rows):
        status, root = classify(r["xml"])
        if root is None:
            continue
        h = root.attrib
        for i, p in enumerate(root.findall("positions/position"), start=1):
            a = p.attrib
            out.append(dict(
                oper_day=day(h.get("operDay")), shop=ident(h.get("shop")), till=ident(h.get("cash")),
                shift=ident(h.get("shift")), receipt_no=ident(h.get("number")), fiscal_doc=h.get("fiscalDocNum"),
                receipt_total=num(h.get("amount"), 2), receipt_discount=num(h.get("discountAmount"), 2),
                line_no=ident(a.get("order", h.get("order"))), goods_code=ident(a.get("goodsCode")),
                line_qty=num(a.get("count"), 3), unit_price=num(a.get("cost"), 2),
                line_discount=num(a.get("discountValue"), 2), net_unit_price=num(a.get("costWithDiscount"), 2),
                line_amount=num(a.get("amount"), 2), vat_rate=num(a.get("nds"), 2), vat_amount=num(a.get("ndsSum"), 2),
                bar_code=a.get("barCode"), depart_number=a.get("departNumber"), date_commit=a.get("dateCommit"),
                insert_type=a.get("insertType"), file_name=r["file_name"], file_offset=r["file_offset"],
                position_index=i))
    return out


def discount_lines(loy_rows):
    out = []
    for r in dedup(loy_rows):
        root = parse_purchase(r["xml"].strip())
        if root is None:
            raise ValueError("malformed loyalty fragment")
        h = root.attrib
        found = [e for e in root.iter("discount") if e is not root]
        for i, d in enumerate(found, start=1):
            a = d.attrib
            out.append(dict(
                oper_day=day(h.get("saletime")), shop=ident(h.get("shop")), till=ident(h.get("cash")),
                shift=ident(h.get("shift")), receipt_no=ident(h.get("number")), line_no=ident(a.get("positionId")),
                goods_code=ident(a.get("goodCode")), promo_code=a.get("AdvertActExternalCode"),
                promo_qty=num(a.get("quantity"), 3), advert_guid=a.get("AdvertActGUID"),
                card_number=a.get("card-number"), advert_type=a.get("advertType"),
                is_discount_purchase=a.get("isDiscountPurchase"), discount_type=a.get("AdvertActDiscountType"),
                file_name=r["file_name"], file_offset=r["file_offset"], discount_index=i))
    return out


LINE_KEY = ("oper_day", "shop", "till", "shift", "receipt_no", "goods_code", "line_no")
RECEIPT_KEY = LINE_KEY[:5]
DISCOUNT_PAYLOAD = ("promo_code", "promo_qty", "advert_guid", "card_number", "advert_type",
                    "is_discount_purchase", "discount_type")


def join_lines_discounts(lines, discounts):
    index = defaultdict(list)
    for d in discounts:
        index[tuple(d[k] for k in LINE_KEY)].append(d)
    out = []
    for line in lines:
        matches = index.get(tuple(line[k] for k in LINE_KEY)) or [None]
        for d in matches:
            row = dict(line)
            for c in DISCOUNT_PAYLOAD:
                row[c] = d[c] if d else None
            row["discount_file"] = d["file_name"] if d else None
            row["discount_offset"] = d["file_offset"] if d else None
            row["discount_index"] = d["discount_index"] if d else None
            out.append(row)
    return out


def join_dictionary(joined, dictionary):
    index = defaultdict(list)
    for d in dictionary:
        index[(d["goods_code"], d["promo_code"])].append(d)
    out = []
    for row in joined:
        for d in index.get((row["goods_code"], row["promo_code"])) or [None]:
            r = dict(row)
            for c in ("mechanic", "promo_name", "goods_name"):
                r[c] = d[c] if d else None
            out.append(r)
    return out


def excluding(rows, col, value):
    return [r for r in rows if r[col] != value]


def _s(values):
    return sum((v for v in values if v is not None), Decimal(0))


def group(rows, keys, drop_null_keys):
    g = defaultdict(list)
    for r in rows:
        k = tuple(r[c] for c in keys)
        if drop_null_keys and any(v is None for v in k):
            continue
        g[k].append(r)
    return g


def item_day(kept):
    out = {}
    for k, rs in group(kept, ("oper_day", "shop", "goods_code"), True).items():
        out[k] = (_s(r["line_amount"] for r in rs), len({r["fiscal_doc"] for r in rs} - {None}),
                  _s(r["line_discount"] for r in rs), _s(r["promo_qty"] for r in rs))
    return out


def promo_day(kept, key="promo_name"):
    out = {}
    for k, rs in group(kept, ("oper_day", "shop", key), True).items():
        out[k] = (_s(r["line_amount"] for r in rs), len({r["fiscal_doc"] for r in rs} - {None}))
    return out


DOC_ORDER = ("file_name", "file_offset", "position_index", "discount_file", "discount_offset", "discount_index")


def _order_key(r):
    return tuple((0, None) if r[c] is None else (1, r[c]) for c in DOC_ORDER)


def first_rows(kept):
    firsts = {}
    for r in sorted(kept, key=_order_key):
        firsts.setdefault(r["fiscal_doc"], r)
    return firsts


def shop_day(kept):
    out = defaultdict(lambda: [Decimal(0), 0])
    for doc, r in first_rows(kept).items():
        if r["shop"] is None or r["oper_day"] is None:
            continue
        acc = out[(r["shop"], r["oper_day"])]
        acc[0] += r["receipt_total"] or Decimal(0)
        acc[1] += doc is not None
    return {k: tuple(v) for k, v in out.items()}


def shop_day_by_receipt_key(kept):
    firsts = {}
    for r in sorted(kept, key=_order_key):
        firsts.setdefault(tuple(r[c] for c in RECEIPT_KEY), r)
    out = defaultdict(lambda: [Decimal(0), 0])
    for r in firsts.values():
        if r["shop"] is None or r["oper_day"] is None:
            continue
        acc = out[(r["shop"], r["oper_day"])]
        acc[0] += r["receipt_total"] or Decimal(0)
        acc[1] += 1
    return {k: tuple(v) for k, v in out.items()}


def _ratio(num_, den):
    return float(num_) / float(den) if den > 0 else 0.0


def enrich(facts, key="promo_name", rounding=ROUNDING, by_receipt_key=False):
    kept = excluding(facts, key, rounding)
    items, promos = item_day(kept), promo_day(kept, key)
    shops = shop_day_by_receipt_key(kept) if by_receipt_key else shop_day(kept)
    out = []
    for r in kept:
        e = dict(r)
        i = items.get((r["oper_day"], r["shop"], r["goods_code"]))
        p = promos.get((r["oper_day"], r["shop"], r[key]))
        s = shops.get((r["shop"], r["oper_day"]))
        e.update(item_sales=i[0] if i else None, item_receipts=i[1] if i else None,
                 item_discount=i[2] if i else None, item_qty=i[3] if i else None,
                 promo_sales=p[0] if p else None, promo_receipts=p[1] if p else None,
                 shop_sales=s[0] if s else None, shop_receipts=s[1] if s else None)
        for c, v in list(e.items()):
            if v is None and c in NUMERIC:
                e[c] = 0
        e["discount_share"] = _ratio(e["item_discount"], e["item_sales"])
        e["promo_share_of_shop"] = _ratio(e["promo_sales"], e["shop_sales"])
        e["item_share_of_promo"] = _ratio(e["item_sales"], e["promo_sales"])
        e["avg_promo_price"] = _ratio(e["item_sales"], e["item_qty"])
        out.append(e)
    return out


NUMERIC = {"shop", "till", "shift", "receipt_no", "receipt_total", "receipt_discount", "line_no", "goods_code",
           "line_qty", "unit_price", "line_discount", "net_unit_price", "line_amount", "vat_rate", "vat_amount",
           "file_offset", "position_index", "promo_qty", "discount_offset", "discount_index", "item_sales",
           "item_receipts", "item_discount", "item_qty", "promo_sales", "promo_receipts", "shop_sales",
           "shop_receipts"}


def receipts_with_null(rs):
    docs = {r["fiscal_doc"] for r in rs}
    return len(docs)


def promo_summary(enriched):
    out = {}
    for k, rs in group(enriched, ("promo_name", "mechanic"), False).items():
        out[k] = (_s(r["line_amount"] for r in rs), receipts_with_null(rs), _s(r["line_discount"] for r in rs))
    return out


def promo_summary_lines_once(enriched):
    out = {}
    for k, rs in group(enriched, ("promo_name", "mechanic"), False).items():
        lines = {}
        for r in rs:
            lines[(r["file_name"], r["file_offset"], r["position_index"])] = r
        out[k] = (_s(r["line_amount"] for r in lines.values()), receipts_with_null(rs),
                  _s(r["line_discount"] for r in lines.values()))
    return out


def half_even_cents(x):
    return round(x * 100) / 100


def product_summary(enriched):
    out = {}
    for k, rs in group(enriched, ("goods_name",), False).items():
        n = len(rs)
        out[k[0]] = (_s(r["line_amount"] for r in rs), _s(r["promo_qty"] for r in rs),
                     half_even_cents(sum(r["avg_promo_price"] for r in rs) / n),
                     half_even_cents(sum(r["discount_share"] for r in rs) / n))
    return out


def promo_series(enriched, key="promo_name", ticket=TICKET):
    rows = excluding(enriched, key, ticket)
    out = {}
    for k, rs in group(rows, (key,), False).items():
        out[k[0]] = (_s(r["line_amount"] for r in rs), receipts_with_null(rs), _s(r["line_discount"] for r in rs))
    return out


def _null_first(v):
    return (0, "") if v is None else (1, v)


def top(series, measure_index, k):
    items = sorted(series.items(), key=lambda kv: (-kv[1][measure_index], _null_first(kv[0])))
    return [(i + 1, key, vals[measure_index]) for i, (key, vals) in enumerate(items[:k])]


def turnover_share(series):
    total = sum(v[0] for v in series.values())
    return {k: (float(v[0]) / float(total) if total != 0 else None) for k, v in series.items()}


def realisation(enriched_by_code):
    out = {}
    for k, rs in group(enriched_by_code, ("goods_code",), False).items():
        sales = _s(r["line_amount"] for r in rs)
        prices = _s(r["unit_price"] for r in rs)
        out[k[0]] = (sales, prices, float(sales) / float(prices) if prices != 0 else None)
    return out
