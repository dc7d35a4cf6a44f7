"""Job entry points: one function per report query, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the source tables as Parquet:
``pos_export``, ``loyalty_export``, ``promo_dictionary``, ``promo_plan``, ``plan_promo_codes``,
``promo_name_periods`` and ``crm_contact_lines`` (each ``<name>.parquet``). Each job reads what it needs,
writes the tables its step produces under the session's output root (see
``tillroll.session``) and returns the result as a DataFrame. The exports' typed lines are kept there too, and
parsed again only when the files of an export change. Stages a job only
needs internally land in a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import BY_CODE, BY_NAME
from tillroll.functions.measures import distinct_with_null
from tillroll.operators import (
    diagnostics, forecast, metrics, plan_checks, present, promo_effects, promo_plan, promo_turnover, rankings, receipts, summaries)
from tillroll.operators.clean_dictionary import clean_dictionary as clean_entries
from tillroll.operators.facts import build_facts as build_fact_rows
from tillroll.plans import refresh, report
from tillroll.plans.report import landed
from tillroll.session import materialize, output_path, run_path, scratch_path
from tillroll.sinks import tables as sinks
from tillroll.sinks.versions import files_identity, reuse
from tillroll.sources import xml_exports as X
from tillroll.sources.contacts import parse_contact_lines

POS = "pos_export"
LOYALTY = "loyalty_export"
DICTIONARY = "promo_dictionary"
PLAN = "promo_plan"
PLAN_CODES = "plan_promo_codes"
NAME_PERIODS = "promo_name_periods"
CONTACTS = "crm_contact_lines"

# Mechanics selected by default when filtering by promotion type: percentage
# discounts and multi-buy offers.
DEFAULT_MECHANICS = ("Процентная скидка", "N+1")
PLAN_SAMPLE_ROWS = 5000
PLAN_PREVIEW_ROWS = 10


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _table_name(tables_dir: str) -> str:
    """A name for tables kept about a folder. Folders may share their last name, so the whole path tells them apart."""
    folder = tables_dir.rstrip("/")
    return f"{folder.rsplit('/', 1)[-1]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def _exports(spark, tables_dir) -> report.Landed:
    """Both exports as typed lines; only changed ones are parsed again."""
    pos, loyalty = (f"{tables_dir.rstrip('/')}/{name}.parquet" for name in (POS, LOYALTY))
    return report.reuse_exports(spark, pos, loyalty, output_path(spark, "landed", _table_name(tables_dir)))


def _receipt_lines(spark, tables_dir) -> DataFrame:
    return report.reuse_receipt_lines(spark, f"{tables_dir.rstrip('/')}/{POS}.parquet",
                                      output_path(spark, "landed", _table_name(tables_dir)))


def _discount_lines(spark, tables_dir) -> DataFrame:
    return report.reuse_discount_lines(spark, f"{tables_dir.rstrip('/')}/{LOYALTY}.parquet",
                                       output_path(spark, "landed", _table_name(tables_dir)))


def _facts(spark, tables_dir, out, **kw) -> DataFrame:
    return report.facts_table(_exports(spark, tables_dir), read_source(spark, tables_dir, DICTIONARY), out, **kw)


def _kept(spark, tables_dir) -> DataFrame:
    return metrics.without_rounding(_facts(spark, tables_dir, scratch_path(spark)))


def _enriched(spark, tables_dir) -> DataFrame:
    """Enriched rows planned over the landed facts (views of it need no written copy)."""
    return metrics.enrich_facts(_facts(spark, tables_dir, scratch_path(spark)))


def _enriched_rows(spark, tables_dir) -> DataFrame:
    """As :func:`_enriched`, for views that show the day metrics of every row: heavy shop days are split."""
    return metrics.enrich_facts(_facts(spark, tables_dir, scratch_path(spark)), land=materialize)


def _enriched_by_code(spark, tables_dir, land=None) -> DataFrame:
    return metrics.enrich_facts(report.joined_table(_exports(spark, tables_dir), scratch_path(spark)), BY_CODE, land=land)


# Landing ------------------------------------------------------------------

def land_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales export to typed receipt lines; unreadable fragments to a quarantine."""
    return report.land_receipt_lines(read_source(spark, tables_dir, POS), run_path(spark, "landing"))


def land_discount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty export to typed discount lines; fails on any malformed fragment."""
    return report.land_discount_lines(read_source(spark, tables_dir, LOYALTY), run_path(spark, "landing"))


def salvage_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every sales fragment: ok, repaired or rejected (quarantined)."""
    out = run_path(spark, "salvage")
    classified = X.classify_sales_fragments(X.fragments_to_parse(read_source(spark, tables_dir, POS)))
    classified = materialize(classified)
    sinks.write_table(X.quarantined_fragments(classified), f"{out}/quarantine")
    return landed(classified.select("file_name", "file_offset", "status"), f"{out}/status")


def build_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with each matching discount and its dictionary names."""
    return _facts(spark, tables_dir, run_path(spark, "facts_job"))


def join_lines_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with each matching discount, no dictionary: the by-code facts."""
    return report.joined_table(_exports(spark, tables_dir), run_path(spark, "joined_job"))


def facts_without_rounding_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with rounding discounts removed before the line join."""
    return _facts(spark, tables_dir, scratch_path(spark), rounding_before_join=True)


def write_stage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table saved to its stage path, replacing earlier content."""
    facts = _facts(spark, tables_dir, scratch_path(spark))
    return sinks.write_stage_table(facts, output_path(spark, "stage", "facts"))


# Day metrics and enrichment ----------------------------------------------

def item_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.item_day_metrics(_kept(spark, tables_dir))


def promo_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.promo_day_metrics(_kept(spark, tables_dir))


def first_row_per_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.first_row_per_receipt(_kept(spark, tables_dir))


def shop_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.shop_day_metrics(metrics.first_row_per_receipt(_kept(spark, tables_dir)))


def shop_day_metrics_by_receipt_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.shop_day_metrics_by_receipt_key(_kept(spark, tables_dir))


def promo_shop_day_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept(spark, tables_dir)
    return metrics.promo_shop_day_shares(metrics.promo_day_metrics(kept),
                                         metrics.shop_day_metrics(metrics.first_row_per_receipt(kept)))


def enrich_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with its day metrics and ratios; writes the enriched table."""
    out = run_path(spark, "enrich_job")
    return report.enriched_table(_facts(spark, tables_dir, out), out)


def enrich_facts_by_receipt_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_path(spark, "enrich_by_receipt_key_job")
    return report.enriched_table(_facts(spark, tables_dir, out), out, by_receipt_key=True)


def approx_item_day_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_item_day_receipts(_kept(spark, tables_dir))


def card_day_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loyalty card and day: receipts, lines, turnover and discount."""
    return summaries.card_day_metrics(_kept(spark, tables_dir))


def promo_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promotion name and day across shops: sales, receipts and discount."""
    return summaries.promo_daily_trend(_kept(spark, tables_dir))


def promo_period_counts(spark: SparkSession, tables_dir: str, from_day=None, to_day=None) -> DataFrame:
    """Promotions with sales in the period (the whole period when no bounds are given)."""
    return summaries.promo_period_counts(_kept(spark, tables_dir), from_day, to_day)


# Views of the enriched rows -------------------------------------------------

def distinct_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return present.distinct_shops(_enriched(spark, tables_dir))


def detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return present.detail_report(_enriched_rows(spark, tables_dir))


def detail_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report under the column headers that its readers know."""
    return present.with_display_labels(detail_report(spark, tables_dir), present.DETAIL_LABELS)


def shop_slice(spark: SparkSession, tables_dir: str, shop: int | None = None) -> DataFrame:
    """One shop's enriched rows; by default the shop with the most rows (ties: lowest number)."""
    enriched = _enriched_rows(spark, tables_dir)
    if shop is not None:
        return present.shop_slice(enriched, shop)
    biggest = (enriched.groupBy("shop").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("shop")).limit(1).select("shop"))
    return enriched.join(F.broadcast(biggest), "shop", "left_semi").select(*enriched.columns)


def filter_by_promo_type(spark: SparkSession, tables_dir: str, mechanics=DEFAULT_MECHANICS) -> DataFrame:
    return present.filter_by_promo_type(_enriched_rows(spark, tables_dir), mechanics)


def promo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.promo_summary(_enriched(spark, tables_dir))


def promo_summary_lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.promo_summary_lines_once(_enriched(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_summary(_enriched(spark, tables_dir))


def sales_by_promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sales_by_promo(_enriched(spark, tables_dir))


def receipts_by_promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.receipts_by_promo(_enriched(spark, tables_dir))


def discount_by_promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.discount_by_promo(_enriched(spark, tables_dir))


def approx_receipts_by_promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate receipts per promotion, from daily sketches that are kept until a source file changes."""
    sources = [files_identity(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") for name in (POS, LOYALTY, DICTIONARY)]
    sketches = reuse(spark, output_path(spark, "receipt_sketches", _table_name(tables_dir)),
                     " ".join([report.LANDING_RULES, *sources]), lambda: summaries.daily_receipt_sketches(_kept(spark, tables_dir)))
    return summaries.approx_receipts_by_promo(sketches)


def promo_turnover_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.with_turnover_share(summaries.sales_by_promo(_enriched(spark, tables_dir)))


def top_promos_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = summaries.with_turnover_share(summaries.sales_by_promo(_enriched(spark, tables_dir)))
    return rankings.top_by_share(shares, k=BY_NAME.top_share)


def top_promos_by_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_by_receipts(summaries.receipts_by_promo(_enriched(spark, tables_dir)), k=BY_NAME.top_receipts)


def top_promos_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_by_discount(summaries.discount_by_promo(_enriched(spark, tables_dir)), k=BY_NAME.top_discount)


def top_promos_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, the promotions on most receipts (shopper ticket excluded)."""
    kept = metrics.excluding(_enriched(spark, tables_dir), "promo_name", BY_NAME.ticket)
    per_shop = kept.groupBy("shop", "promo_name").agg(distinct_with_null(F.col("fiscal_doc")).alias("receipts"))
    return rankings.top_per_group(per_shop, "shop", "receipts", "promo_name", BY_NAME.top_receipts)


# The by-code (draft) report ------------------------------------------------

def item_price_realisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.item_price_realisation(_enriched_by_code(spark, tables_dir))


def top_items_by_realisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    realisation = summaries.item_price_realisation(_enriched_by_code(spark, tables_dir))
    return rankings.top_items_by_realisation(realisation, BY_CODE.top_items)


def promoted_lines_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return present.promoted_lines_only(_enriched_by_code(spark, tables_dir, land=materialize))


def promo_report_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.promo_report_by_code(_exports(spark, tables_dir), run_path(spark, "report_by_code"))


# Reconciliation --------------------------------------------------------------

def orphan_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    exp = _exports(spark, tables_dir)
    return diagnostics.orphan_discounts(exp.lines, exp.discounts)


def unlisted_promo_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir, scratch_path(spark))
    return diagnostics.unlisted_promo_codes(facts, read_source(spark, tables_dir, DICTIONARY))


def duplicate_dictionary_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.duplicate_dictionary_pairs(read_source(spark, tables_dir, DICTIONARY))


def shared_promo_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.shared_promo_names(read_source(spark, tables_dir, DICTIONARY))


def fiscal_doc_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _receipt_lines(spark, tables_dir)
    return diagnostics.fiscal_doc_collisions(lines)


def receipt_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported receipts whose header total differs from their lines' sum."""
    lines = _receipt_lines(spark, tables_dir)
    return diagnostics.receipt_total_mismatch(lines)


def after_midnight_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounts lost to the day key: they match a line of the previous business day."""
    exp = _exports(spark, tables_dir)
    return diagnostics.after_midnight_discounts(exp.lines, exp.discounts)


# Receipts and promotion effects ------------------------------------------------

def _receipt_versions(spark, tables_dir) -> DataFrame:
    fragments = X.fragments_to_parse(read_source(spark, tables_dir, POS))
    return materialize(X.receipt_version_rows(X.classify_sales_fragments(fragments)))


def _current_lines(spark, tables_dir) -> DataFrame:
    return materialize(receipts.current_versions(_receipt_versions(spark, tables_dir)))


def current_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the latest exported version of each receipt, so re-exported ones count once."""
    versions = _receipt_versions(spark, tables_dir)
    return landed(receipts.current_versions(versions), run_path(spark, "current_receipt_lines"))


def turnover_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each business day's turnover grew as late files arrived, to see when a day is complete."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("loaded_at")) / 86400).cast("int"))
    loads = read_source(spark, tables_dir, POS).groupBy(*X.FRAGMENT_ID).agg(day.alias("load_day"))
    return receipts.turnover_as_known(_receipt_versions(spark, tables_dir), loads)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items on the same receipts, to choose partners and placements for promotions."""
    return receipts.bought_together(materialize(receipts.receipt_items(_receipt_lines(spark, tables_dir))))


def plan_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each planned item sold under its project's promotions, and its sales."""
    exports = _exports(spark, tables_dir)
    return promo_effects.plan_vs_actual(read_source(spark, tables_dir, PLAN), read_source(spark, tables_dir, PLAN_CODES),
                                        exports.lines, exports.discounts)


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An item's mean daily units while a promotion ran, against its other days."""
    exports = _exports(spark, tables_dir)
    facts = build_fact_rows(exports.lines, exports.discounts, read_source(spark, tables_dir, DICTIONARY))
    return promo_effects.promo_uplift(facts, exports.lines)


def apportioned_promo_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and discount divided among promotions, so that they add up to the real totals."""
    discounts = report.land_discount_lines(read_source(spark, tables_dir, LOYALTY), scratch_path(spark), given=True)
    return promo_turnover.apportioned_promo_turnover(_current_lines(spark, tables_dir), discounts)


def promo_sales_by_valid_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each promotion code under the name it had on the day of sale."""
    discounts = _discount_lines(spark, tables_dir)
    return promo_turnover.promo_sales_by_valid_name(_current_lines(spark, tables_dir), discounts,
                                                    read_source(spark, tables_dir, NAME_PERIODS))


def promo_basket_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers of an item spend on other goods, with and without each promotion."""
    return promo_turnover.promo_basket_value(_current_lines(spark, tables_dir), _discount_lines(spark, tables_dir))


def forecast_item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units of each item: forecasts for the last known week, as a test, and for the coming one."""
    return forecast.forecast_item_demand(materialize(forecast.item_days(_current_lines(spark, tables_dir))))


# Writers and whole reports --------------------------------------------------

def _landed_enriched(spark, tables_dir) -> DataFrame:
    """Enriched rows written once, for jobs that read them several times."""
    out = scratch_path(spark)
    return report.enriched_table(_facts(spark, tables_dir, out), out)


def write_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.write_by_shop(_enriched_rows(spark, tables_dir), output_path(spark, "enriched_by_shop"))


def republish_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.republish_partitions(_enriched_rows(spark, tables_dir), output_path(spark, "published"))


def write_by_promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.write_by_promo(_enriched_rows(spark, tables_dir), output_path(spark, "enriched_by_promo"))


def write_report_bundle(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    datasets = report.report_datasets(_landed_enriched(spark, tables_dir))
    return sinks.write_bundle(datasets, output_path(spark, "bundles"), run_date)


def promo_report(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    return report.promo_report(spark, _exports(spark, tables_dir), read_source(spark, tables_dir, DICTIONARY),
                               run_path(spark, "report"), output_path(spark, "reports"),
                               run_date or dt.date.today())


# Promotion plan ---------------------------------------------------------------

def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.profile_table(read_source(spark, tables_dir, PLAN))


def plan_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the first 5,000 plan rows; writes the profile, a preview and the sample."""
    out = run_path(spark, "plan_profile")
    sample = landed(promo_plan.head_rows(read_source(spark, tables_dir, PLAN), PLAN_SAMPLE_ROWS), f"{out}/sample")
    sinks.write_table(promo_plan.head_rows(sample, PLAN_PREVIEW_ROWS), f"{out}/preview")
    return landed(promo_plan.profile_table(sample), f"{out}/profile")


def plan_project_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.plan_project_items(read_source(spark, tables_dir, PLAN))


def plan_item_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.plan_item_offers(read_source(spark, tables_dir, PLAN))


def plan_previous_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.plan_previous_price(read_source(spark, tables_dir, PLAN))


def plan_project_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.plan_project_overview(read_source(spark, tables_dir, PLAN))


def plan_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Project calendar relative to ``as_of`` (today when not given)."""
    return promo_plan.plan_calendar(read_source(spark, tables_dir, PLAN), as_of)


def plan_item_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_plan.plan_item_placements(read_source(spark, tables_dir, PLAN))


def plan_project_detail(spark: SparkSession, tables_dir: str, projid: str | None = None) -> DataFrame:
    """The item list of one project; by default the first project by id."""
    plan = read_source(spark, tables_dir, PLAN)
    if projid is None:
        projid = plan.agg(F.min("PROJID")).first()[0]
    return promo_plan.plan_project_detail(plan, projid)


def plan_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items planned in two projects on the same days."""
    return plan_checks.plan_conflicts(read_source(spark, tables_dir, PLAN))


def off_plan_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounts on planned items outside the days of their plan project."""
    return plan_checks.off_plan_discounts(_discount_lines(spark, tables_dir), read_source(spark, tables_dir, PLAN),
                                          read_source(spark, tables_dir, PLAN_CODES))


def clean_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion dictionary with one entry per item and promotion; writes it."""
    return landed(clean_entries(read_source(spark, tables_dir, DICTIONARY)), run_path(spark, "clean_dictionary"))


def refresh_daily_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring the daily shop metrics up to date with the loads in ``tables_dir``.

    The maintained table defaults to one per source folder under the output root.
    """
    target = target or output_path(spark, "daily_metrics", _table_name(tables_dir))
    pos, loy = read_source(spark, tables_dir, POS), read_source(spark, tables_dir, LOYALTY)
    return refresh.refresh_daily_metrics(spark, pos, loy, read_source(spark, tables_dir, DICTIONARY), target)


# Contacts -----------------------------------------------------------------------

def scan_semicolon_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_contact_lines(read_source(spark, tables_dir, CONTACTS))
