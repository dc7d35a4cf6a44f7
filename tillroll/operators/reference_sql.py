"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside the operator modules reads the source tables
as views named after them (``pos_export``, ``loyalty_export``,
``promo_dictionary``, ``promo_plan``). Statements over the exports begin with
the shared ``export_lines.sql`` (and ``export_facts.sql``) common table
expressions. The tests run these statements on DuckDB and compare the Spark
queries with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
QUERIES = ("duplicate_dictionary_pairs", "shared_promo_names", "plan_project_items", "plan_item_offers",
           "plan_previous_price", "plan_project_overview", "plan_item_placements", "plan_calendar",
           "profile_table")


# Statements over the exports: the shared expressions each one starts from, then the
# file with its final part. Some queries return what another one does (a stage table
# holds the facts; the streams and the refresh end equal to their batch queries).
_L = ("export_lines",)
_F = ("export_lines", "export_facts")
_E = ("export_lines", "export_facts", "export_enriched")
_S = ("export_lines", "export_facts", "export_enriched", "promo_series")
_C = ("export_lines", "export_facts", "export_enriched_by_code")
EXPORT_QUERIES = {
    "salvage_xml_records": (*_L, "salvage_xml_records"),
    "land_receipt_lines": (*_L, "land_receipt_lines"),
    "land_discount_lines": (*_L, "land_discount_lines"),
    "stream_land_receipts": (*_L, "land_receipt_lines"),
    "stream_land_discounts": (*_L, "land_discount_lines"),
    "orphan_discounts": (*_L, "orphan_discounts"),
    "fiscal_doc_collisions": (*_L, "fiscal_doc_collisions"),
    "facts_without_rounding_discounts": (*_L, "facts_without_rounding_discounts"),
    "join_lines_discounts": (*_F, "join_lines_discounts"),
    "build_facts": (*_F, "build_facts"),
    "write_stage_table": (*_F, "build_facts"),
    "unlisted_promo_codes": (*_F, "unlisted_promo_codes"),
    "item_day_metrics": (*_F, "item_day_metrics"),
    "promo_day_metrics": (*_F, "promo_day_metrics"),
    "stream_promo_day_metrics": (*_F, "promo_day_metrics"),
    "first_row_per_receipt": (*_F, "first_row_per_receipt"),
    "shop_day_metrics": (*_F, "shop_day_metrics"),
    "shop_day_metrics_by_receipt_key": (*_F, "shop_day_metrics_by_receipt_key"),
    "refresh_daily_metrics": (*_F, "shop_day_metrics_by_receipt_key"),
    "stream_shop_day_metrics": (*_F, "shop_day_metrics_by_receipt_key"),
    "promo_summary": (*_F, "promo_summary"),
    "sales_by_promo": (*_F, "sales_by_promo"),
    "receipts_by_promo": (*_F, "receipts_by_promo"),
    "discount_by_promo": (*_F, "discount_by_promo"),
    "promo_period_counts": (*_F, "promo_period_counts"),
    "promo_shop_day_shares": (*_E, "promo_shop_day_shares"),
    "enrich_facts": (*_E, "enrich_facts"),
    "enrich_facts_by_receipt_key": (*_E, "enrich_facts_by_receipt_key"),
    "detail_report": (*_E, "detail_report"),
    "promo_report": (*_E, "promo_report"),
    "distinct_shops": (*_E, "distinct_shops"),
    "filter_by_promo_type": (*_E, "filter_by_promo_type"),
    "shop_slice": (*_E, "shop_slice"),
    "promo_summary_lines_once": (*_E, "promo_summary_lines_once"),
    "product_summary": (*_E, "product_summary"),
    "top_promos_per_shop": (*_E, "top_promos_per_shop"),
    "write_by_shop": (*_E, "write_by_shop"),
    "republish_partitions": (*_E, "republish_partitions"),
    "write_by_promo": (*_E, "write_by_promo"),
    "promo_turnover_share": (*_S, "promo_turnover_share"),
    "top_promos_by_share": (*_S, "top_promos_by_share"),
    "top_promos_by_receipts": (*_S, "top_promos_by_receipts"),
    "top_promos_by_discount": (*_S, "top_promos_by_discount"),
    "write_report_bundle": (*_S, "write_report_bundle"),
    "item_price_realisation": (*_C, "item_price_realisation"),
    "top_items_by_realisation": (*_C, "top_items_by_realisation"),
    "promoted_lines_only": (*_C, "promoted_lines_only"),
    "promo_report_by_code": (*_C, "promo_report_by_code"),
}


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    return "\n".join(_read(p) for p in EXPORT_QUERIES.get(name, (name,)))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in (*QUERIES, *EXPORT_QUERIES)}
