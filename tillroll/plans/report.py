"""The composed report pipelines: landing, facts, enrichment and the full reports.

Each stage lands as a Parquet table and the next stage reads it back. That is
how the report runs on a cluster: the XML is parsed once, later stages scan
narrow columnar tables with column pruning and predicate pushdown, and a lost
executor recomputes from the last landed table instead of from the raw export.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillroll.config import BY_CODE, BY_NAME, ReportConfig
from tillroll.operators import facts as facts_ops
from tillroll.operators import metrics, present, rankings, summaries
from tillroll.sinks.tables import read_all_shops, read_table, run_stamp, write_bundle, write_by_shop, write_table
from tillroll.sinks.versions import files_identity, reuse
from tillroll.sources import xml_exports as X
from tillroll.sources.dictionary import read_promo_dictionary
from tillroll.sources.xml_files import read_export_files
from tillroll.session import materialize

# Raised whenever the landed tables would come out differently, so that kept ones are made anew.
LANDING_RULES = "rules 1"


def landed(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back."""
    write_table(df, path)
    return read_table(df.sparkSession, path, like=df)


@dataclass(frozen=True)
class Landed:
    lines: DataFrame
    discounts: DataFrame


def land_receipt_lines(pos_export: DataFrame, out: str) -> DataFrame:
    """Land the sales export: ``out/receipt_lines`` and ``out/receipt_quarantine``.

    Fragments are parsed once and kept (memory, spilling to disk) while both
    outputs are written; a lost executor recomputes its share from the export.
    """
    rows = X.sales_landing_rows(X.classify_sales_fragments(X.fragments_to_parse(pos_export)))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(X.quarantine_of_landing_rows(rows), f"{out}/receipt_quarantine")
        return landed(X.lines_of_landing_rows(rows), f"{out}/receipt_lines")
    finally:
        rows.unpersist()


def checked_discounts(loyalty_export: DataFrame, given: bool = False) -> DataFrame:
    """The typed discounts of the loyalty export; fails on malformed XML. Each fragment is parsed once, in one pass."""
    rows = materialize(X.loyalty_landing_rows(X.parse_loyalty_fragments(X.fragments_to_parse(loyalty_export)), given))
    X.require_valid(rows)
    return X.discounts_of_landing_rows(rows)


def land_discount_lines(loyalty_export: DataFrame, out: str, given: bool = False) -> DataFrame:
    """Land the loyalty export strictly: fail, writing nothing, on malformed XML.

    With ``given``, a column of that name holds what each discount gave.
    """
    return landed(checked_discounts(loyalty_export, given), f"{out}/discount_lines")


def reuse_receipt_lines(spark: SparkSession, pos_path: str, root: str) -> DataFrame:
    """The receipt lines of the sales export at ``pos_path``, parsed only if its files changed since the last time.

    The table is kept below ``root``.
    """
    def land() -> DataFrame:
        rows = X.classify_sales_fragments(X.fragments_to_parse(spark.read.parquet(pos_path)))
        return X.receipt_lines_from_classified(rows)

    return reuse(spark, f"{root}/receipt_lines", _source(spark, pos_path), land)


def reuse_discount_lines(spark: SparkSession, loyalty_path: str, root: str) -> DataFrame:
    """As :func:`reuse_receipt_lines`, for the loyalty export. Malformed XML fails each time and keeps nothing."""
    def land() -> DataFrame:
        return checked_discounts(spark.read.parquet(loyalty_path))

    return reuse(spark, f"{root}/discount_lines", _source(spark, loyalty_path), land)


def _source(spark: SparkSession, path: str) -> str:
    return f"{LANDING_RULES} {files_identity(spark, path)}"


def reuse_exports(spark: SparkSession, pos_path: str, loyalty_path: str, root: str) -> Landed:
    discounts = reuse_discount_lines(spark, loyalty_path, root)
    return Landed(reuse_receipt_lines(spark, pos_path, root), discounts)


def facts_table(exp: Landed, dictionary: DataFrame, out: str, rounding_before_join: bool = False) -> DataFrame:
    """Write the fact table ``out/facts``."""
    build = facts_ops.build_facts_without_rounding if rounding_before_join else facts_ops.build_facts
    return landed(build(exp.lines, exp.discounts, dictionary), f"{out}/facts")


def facts_from_files(spark: SparkSession, sales_files: str, loyalty_files: str, dictionary_files: str, out: str) -> DataFrame:
    """The fact table from the files as they are delivered: XML exports, and the dictionary in workbooks.

    Damaged sales receipts go to ``out/receipt_quarantine``; a malformed loyalty receipt fails the job.
    """
    discounts = land_discount_lines(read_export_files(spark, loyalty_files), out)
    lines = land_receipt_lines(read_export_files(spark, sales_files), out)
    dictionary = materialize(read_promo_dictionary(spark, dictionary_files))
    return facts_table(Landed(lines, discounts), dictionary, out)


def joined_table(exp: Landed, out: str) -> DataFrame:
    """Write the by-code stage table ``out/joined`` (no dictionary)."""
    return landed(facts_ops.join_lines_discounts(exp.lines, exp.discounts), f"{out}/joined")


def enriched_table(facts: DataFrame, out: str, cfg: ReportConfig = BY_NAME,
                   by_receipt_key: bool = False, name: str = "enriched") -> DataFrame:
    return landed(metrics.enrich_facts(facts, cfg, by_receipt_key, land=materialize), f"{out}/{name}")


def report_datasets(enriched: DataFrame, cfg: ReportConfig = BY_NAME) -> dict[str, DataFrame]:
    """The bundle of the named report: detail, two summaries and three rankings."""
    series = materialize(summaries.promo_series(enriched, cfg))
    key = cfg.promo_key
    shares = summaries.with_turnover_share(series.select(key, "sales"), key)
    return {
        "detail": present.detail_report(enriched),
        "promo_summary": summaries.promo_summary(enriched),
        "product_summary": summaries.product_summary(enriched),
        "top_share": rankings.top_by_share(shares, key, cfg.top_share),
        "top_receipts": rankings.top_by_receipts(series, key, cfg.top_receipts),
        "top_discount": rankings.top_by_discount(series, key, cfg.top_discount),
    }


def promo_report(spark: SparkSession, exp: Landed, dictionary: DataFrame, out: str, reports_root: str,
                 run_date: dt.date) -> DataFrame:
    """The whole named report for one run date; returns the detail rows written.

    Writes the facts under ``out``, and below ``reports_root/<dd_MM_yyyy>`` (replacing only that date) the enriched
    rows by shop and the bundle of six datasets made from them.
    """
    facts = facts_table(exp, dictionary, out)
    rows = metrics.enrich_facts(facts, BY_NAME, land=materialize)
    shops = f"{reports_root}/{run_stamp(run_date)}/shops"
    write_by_shop(rows, shops)
    enriched = read_all_shops(spark, shops, like=rows)
    datasets = report_datasets(enriched)
    manifest = write_bundle(datasets, reports_root, run_date)
    manifest.collect()
    return read_table(spark, f"{reports_root}/{run_stamp(run_date)}/detail", like=datasets["detail"])


def by_code_enriched(joined: DataFrame, out: str) -> DataFrame:
    return enriched_table(joined, out, BY_CODE, name="enriched_by_code")


def promo_report_by_code(exp: Landed, out: str) -> DataFrame:
    """The draft report keyed by promotion code; returns the cleaned detail written.

    Writes the joined stage table, the by-code enrichment, the cleaned detail of
    promoted lines and four rankings (share, receipts, discount, realisation).
    """
    joined = joined_table(exp, out)
    enriched = by_code_enriched(joined, out)
    cfg = BY_CODE
    series = materialize(summaries.promo_series(enriched, cfg))
    shares = summaries.with_turnover_share(series.select(cfg.promo_key, "sales"), cfg.promo_key)
    for name, df in {
        "top_share": rankings.top_by_share(shares, cfg.promo_key, cfg.top_share),
        "top_receipts": rankings.top_by_receipts(series, cfg.promo_key, cfg.top_receipts),
        "top_discount": rankings.top_by_discount(series, cfg.promo_key, cfg.top_discount),
        "top_items": rankings.top_items_by_realisation(summaries.item_price_realisation(enriched), cfg.top_items),
    }.items():
        write_table(df, f"{out}/rankings_by_code/{name}")
    return landed(present.promoted_lines_only(enriched), f"{out}/promoted_lines")
