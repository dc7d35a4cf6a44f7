from __future__ import annotations

import pytest

from tillroll.operators import diagnostics, metrics, rankings, summaries
from tillroll.operators import facts as F_
from tillroll.sources import xml_exports as X


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    base = data_dir / "sf0.001"
    pos = spark.read.parquet(str(base / "pos_export.parquet"))
    loy = spark.read.parquet(str(base / "loyalty_export.parquet"))
    dictionary = spark.read.parquet(str(base / "promo_dictionary.parquet"))
    lines, discounts = X.receipt_lines(pos), X.discount_lines(loy)
    return lines, discounts, dictionary


def test_report_path_runs_in_the_jvm(sources):
    lines, discounts, dictionary = sources
    enriched = metrics.enrich_facts(F_.build_facts(lines, discounts, dictionary))
    plan = _plan(summaries.promo_summary(enriched))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_joins_are_equi_joins(sources):
    lines, discounts, dictionary = sources
    facts = F_.build_facts(lines, discounts, dictionary)
    for df in (metrics.enrich_facts(facts), diagnostics.orphan_discounts(lines, discounts),
               diagnostics.unlisted_promo_codes(facts, dictionary)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_each_fragment_is_parsed_once(sources):
    lines, _, _ = sources
    plan = _plan(lines)
    assert plan.count("from_xml(StructField(operDay") == 1


def test_top_k_needs_no_global_sort(sources):
    lines, discounts, dictionary = sources
    enriched = metrics.enrich_facts(F_.build_facts(lines, discounts, dictionary))
    plan = _plan(rankings.top_by_receipts(summaries.receipts_by_promo(enriched)))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(diagnostics.duplicate_dictionary_pairs(
        spark.read.parquet(str(data_dir / "sf0.001" / "promo_dictionary.parquet"))))
    assert "ReadSchema: struct<promo_code:string,goods_code:bigint,promo_name:string>" in plan


def test_turnover_shares_gather_no_promotions_in_one_task(sources):
    lines, discounts, dictionary = sources
    sales = summaries.sales_by_promo(metrics.enrich_facts(F_.build_facts(lines, discounts, dictionary)))
    assert "Window" not in _plan(summaries.with_turnover_share(sales))


def test_fragments_are_not_searched_by_regex_to_trim_them(spark):
    fragments = spark.createDataFrame([], "file_name string, file_offset long, xml string")
    for parsed in (X.classify_sales_fragments(fragments), X.parse_loyalty_fragments(fragments)):
        assert "regexp_replace(xml" not in parsed._jdf.queryExecution().optimizedPlan().toString()
