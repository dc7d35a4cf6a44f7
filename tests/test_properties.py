from __future__ import annotations

import brute_force as bf
from helpers import EXPORT_SCHEMA, assert_same_rows, fragment_rows, read_rows, rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import facts as F_
from tillroll.operators import metrics, summaries
from tillroll.sources import xml_exports as X

# Attribute texts as they occur in the exports, odd ones included: leading zeros,
# "12.0", decimal commas, NaN, blanks and bare ampersands. All values are made up.
ID_TEXT = st.sampled_from(["1", "2", "007", "12.0", "12.5", "-3", " 4 ", "x", "", "1,0"])
MONEY_TEXT = st.sampled_from(["10.00", "0.50", "-3.50", "1,5", "NaN", "7", " 2.25 ", "1e3", ""])
DAY_TEXT = st.sampled_from(["2025-04-29+03:00", "2025-04-30", "2025-13-40+03:00", "29.04.2025", ""])
TEXT = st.sampled_from(["F1", "F2", "A & B", "X&amp;Y", "", "F 3"])


def _attrs(draw, names):
    out = []
    for name, strategy in names:
        if draw(st.booleans()) or name in ("shop", "goodsCode"):
            value = draw(strategy)
            out.append(f'{name}="{value}"')
    return " ".join(out)


@st.composite
def sales_fragment(draw):
    head = _attrs(draw, [("operDay", DAY_TEXT), ("shop", ID_TEXT), ("cash", ID_TEXT), ("number", ID_TEXT),
                         ("fiscalDocNum", TEXT), ("amount", MONEY_TEXT), ("order", ID_TEXT)])
    positions = [
        "<position " + _attrs(draw, [("order", ID_TEXT), ("goodsCode", ID_TEXT), ("count", MONEY_TEXT),
                                      ("amount", MONEY_TEXT), ("barCode", TEXT)]) + "/>"
        for _ in range(draw(st.integers(0, 3)))]
    body = f"<purchase {head}><positions>{''.join(positions)}</positions></purchase>"
    if draw(st.integers(0, 9)) == 0:
        body = body[: draw(st.integers(5, len(body) - 1))]
    return draw(st.sampled_from(["", "  ", "\n"])) + body


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sales_fragment(), min_size=1, max_size=6))
def test_generated_sales_fragments_land_like_the_plain_rules(spark, fragments):
    rows = fragment_rows(fragments)
    df = spark.createDataFrame(rows + rows[:1], EXPORT_SCHEMA)
    as_dicts = [dict(zip(("file_name", "file_offset", "loaded_at", "xml"), r)) for r in rows]
    cols = X.RECEIPT_LINE_COLUMNS
    assert_same_rows(rows_of(X.receipt_lines(df), cols), [tuple(r[c] for c in cols) for r in bf.receipt_lines(as_dicts)])
    assert_same_rows(rows_of(X.salvage_status(df)), bf.salvage(as_dicts))


def _odd(spark, data_dir):
    base = data_dir / "odd"
    lines = X.receipt_lines(spark.read.parquet(str(base / "pos_export.parquet"))).cache()
    discounts = X.discount_lines(spark.read.parquet(str(base / "loyalty_export.parquet"))).cache()
    dictionary = spark.read.parquet(str(base / "promo_dictionary.parquet"))
    return lines, discounts, dictionary


def test_the_line_join_loses_no_line(spark, data_dir):
    lines, discounts, dictionary = _odd(spark, data_dir)
    facts = F_.build_facts(lines, discounts, dictionary)
    line_ids = {r[:3] for r in rows_of(lines, ["file_name", "file_offset", "position_index"])}
    fact_ids = {r[:3] for r in rows_of(facts, ["file_name", "file_offset", "position_index"])}
    assert line_ids == fact_ids


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines, discounts, dictionary = _odd(spark, data_dir)
    base = summaries.promo_summary(metrics.enrich_facts(F_.build_facts(lines, discounts, dictionary)))
    spread = summaries.promo_summary(metrics.enrich_facts(F_.build_facts(
        lines.repartition(13), discounts.repartition(3, "shop"), dictionary.repartition(5))))
    assert rows_of(base) == rows_of(spread)


def test_sample_loyalty_copies_count_once(spark, data_dir):
    path = str(data_dir / "odd" / "loyalty_export.parquet")
    export = spark.read.parquet(path)
    once = rows_of(X.discount_lines(export))
    twice = rows_of(X.discount_lines(export.unionByName(export)))
    assert_same_rows(once, twice)
    assert len(once) == len(bf.discount_lines(read_rows(path)))


@st.composite
def loyalty_fragment(draw):
    head = _attrs(draw, [("saletime", DAY_TEXT), ("shop", ID_TEXT), ("cash", ID_TEXT), ("number", ID_TEXT)])
    groups = []
    for _ in range(draw(st.integers(0, 3))):
        tags = "".join(
            "<discount " + _attrs(draw, [("positionId", ID_TEXT), ("goodCode", ID_TEXT),
                                         ("AdvertActExternalCode", TEXT), ("quantity", MONEY_TEXT),
                                         ("card-number", TEXT)]) + "/>"
            for _ in range(draw(st.integers(1, 3))))
        wrapper = draw(st.sampled_from(["{}", "<discounts>{}</discounts>", "<loyalty><discounts>{}</discounts></loyalty>"]))
        groups.append(wrapper.format(tags))
    return f"<purchase {head}>{''.join(groups)}</purchase>".replace(" & ", " &amp; ")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(loyalty_fragment(), min_size=1, max_size=5))
def test_generated_loyalty_fragments_land_like_the_plain_rules(spark, fragments):
    rows = fragment_rows(fragments, "s1_loy_gen.xml")
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    as_dicts = [dict(zip(("file_name", "file_offset", "loaded_at", "xml"), r)) for r in rows]
    cols = X.DISCOUNT_LINE_COLUMNS
    X.require_well_formed(df)
    assert_same_rows(rows_of(X.discount_lines(df), cols),
                     [tuple(r[c] for c in cols) for r in bf.discount_lines(as_dicts)])
