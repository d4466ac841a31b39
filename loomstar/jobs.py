"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their declared schemas, calls the plan
functions, and returns the resulting DataFrame without collecting it. Jobs that
write (loads, refreshes) write under a fresh run folder in the shared root (see
``loomstar.session``) unless given explicit locations, and return what they
wrote, read back.

Parameters default to the marketplace snapshot the tables describe: the star was
last loaded on 2024-12-15, the sources hold orders as of 2025-01-06, and the next
nightly load runs at 03:00 that day. Pass your own values in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators.star import customer_rows, priced_facts
from loomstar.operators.star import star_order_lines as _star_order_lines
from loomstar.plans import (
    analytics, approx, history, identity, load, maturity, members, quality, reconcile, refresh, replay, report, segments,
    spellings, stages, staging)
from loomstar.schemas import CUSTOMER_KEY, ORDER_EXTRACTS, REPORT_SCHEMA, STAR_SCHEMAS, WATERMARK_SCHEMA
from loomstar.session import new_run_dir, stored
from loomstar.sources import conform
from loomstar.sources.tables import read_sources, read_star, reset_table, scan_table, table_path, write_table

# Defaults for the bundled marketplace snapshot (see module docstring).
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 6, 3, 0, 0)
DEFAULT_WATERMARK = dt.datetime(2024, 12, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2024, 12, 15)


# --- the report and its building blocks -------------------------------------------------------

def monthly_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_customer_report(read_star(spark, tables_dir))


def customer_monthly_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.customer_monthly_measures(read_star(spark, tables_dir))


def median_completion_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.median_completion_days(read_star(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.status_counts(read_star(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.category_counts(read_star(spark, tables_dir))


def craftsman_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.craftsman_counts(read_star(spark, tables_dir))


def top_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.top_category_monthly(read_star(spark, tables_dir))


def top_craftsman_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.top_craftsman_monthly(read_star(spark, tables_dir))


def customer_lifetime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.customer_lifetime_report(read_star(spark, tables_dir))


def check_report_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return quality.report_violations(report.report_rows(priced_facts(star), customer_rows(star)))


def star_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_order_lines(read_star(spark, tables_dir))


# --- reports beyond the customer report ------------------------------------------------------

def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "f_order"), STAR_SCHEMAS["f_order"])


def craftsman_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.craftsman_monthly_report(read_star(spark, tables_dir))


def product_type_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_type_monthly(read_star(spark, tables_dir))


def monthly_platform_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_platform_revenue(read_star(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_cohorts(read_star(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_customers_by_spend(read_star(spark, tables_dir))


def craftsman_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    extracts = scan_table(spark, table_path(tables_dir, "order_extracts"), ORDER_EXTRACTS)
    return stages.craftsman_stage_times(read_sources(spark, tables_dir), extracts)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_segments(read_star(spark, tables_dir))


def report_month_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maturity.report_month_maturity(read_sources(spark, tables_dir), order_extracts(spark, tables_dir))


def open_order_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.open_order_backlog(_facts(spark, tables_dir), as_of)


def completion_time_by_craftsman(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.completion_time_by_craftsman(_facts(spark, tables_dir))


def repeat_buyers_by_craftsman(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.repeat_buyers_by_craftsman(read_star(spark, tables_dir))


# --- star data quality -------------------------------------------------------------------------

def star_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.star_orphan_facts(read_star(spark, tables_dir))


def dimension_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dimension_key_repeats(read_star(spark, tables_dir))


def fact_match_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_match_key_repeats(_facts(spark, tables_dir))


def product_price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_price_versions(read_star(spark, tables_dir).d_product)


def latest_load_stamps(spark: SparkSession, tables_dir: str, watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    return quality.latest_load_stamps(read_star(spark, tables_dir), watermark)


def suspect_completion_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.suspect_completion_dates(_facts(spark, tables_dir))


def late_loaded_facts(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    return quality.late_loaded_facts(_facts(spark, tables_dir), lag_days)


# --- sources and staging -----------------------------------------------------------------------

def conform_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_wide(read_sources(spark, tables_dir).wide)


def conform_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return conform.conform_paired(s.masters_products, s.orders_customers)


def conform_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return conform.conform_normalized(s.normalized_orders, s.normalized_craftsmen, s.normalized_customers)


def conform_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir)
    return conform.conform_external(s.external_orders, s.external_customers)


def stage_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.stage_source_orders(read_sources(spark, tables_dir))


def orphan_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.orphan_source_orders(read_sources(spark, tables_dir))


def cross_source_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.cross_source_copies(conform.tagged_records(read_sources(spark, tables_dir)))


def member_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.member_attribute_conflicts(conform.tagged_records(read_sources(spark, tables_dir)))


def validate_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.validate_source_orders(read_sources(spark, tables_dir))


# --- the load ----------------------------------------------------------------------------------

def candidate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.candidate_customers(stage_source_orders(spark, tables_dir))


def candidate_craftsmen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.candidate_craftsmen(stage_source_orders(spark, tables_dir))


def candidate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.candidate_products(stage_source_orders(spark, tables_dir))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customer members with their fresh ids, above every existing id."""
    cands = load.candidate_customers(stage_source_orders(spark, tables_dir))
    return load.new_members(cands, read_star(spark, tables_dir).d_customer, CUSTOMER_KEY, "customer_id")


def customer_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = load.candidate_customers(stage_source_orders(spark, tables_dir))
    changes = load.attribute_changes(cands, read_star(spark, tables_dir).d_customer, CUSTOMER_KEY, "customer_id",
                                     ["customer_address", "customer_birthday"])
    return changes.select("customer_id", F.col("_old_customer_address").alias("old_address"),
                          F.col("_new_customer_address").alias("new_address"),
                          F.col("_old_customer_birthday").alias("old_birthday"),
                          F.col("_new_customer_birthday").alias("new_birthday"))


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the next load will change, looking keys up in the dimensions as they stand."""
    star = read_star(spark, tables_dir)
    staged = stage_source_orders(spark, tables_dir)
    # Written once, so that no task sorts both the sources' orders and the facts found from them.
    facts = stored(load.resolved_facts(staged, star.d_craftsman, star.d_customer, star.d_product), "staged-facts")
    return load.status_changes(star.f_order, load.kept_facts(facts))


def double_counted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.double_counted_orders(stage_source_orders(spark, tables_dir), read_star(spark, tables_dir))


def _upsert_dimension(spark: SparkSession, tables_dir: str, target: str, load_ts, out_dir: str | None) -> DataFrame:
    """Stage the sources and merge one dimension from them; its refused records are written beside it."""
    out_dir = out_dir or new_run_dir(spark, "load")
    staged = load.stage_to(spark, read_sources(spark, tables_dir), out_dir)
    table, _, candidates = load.load_dimension(spark, staged, read_star(spark, tables_dir), target, load_ts, out_dir)
    rejects = load.DIMENSION_STEPS[target][2](staged, candidates)
    rejects.write.mode("overwrite").parquet(table_path(out_dir, "load_rejects"))
    return table


def upsert_customers(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                     out_dir: str | None = None) -> DataFrame:
    return _upsert_dimension(spark, tables_dir, "d_customer", load_ts, out_dir)


def upsert_craftsmen(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                     out_dir: str | None = None) -> DataFrame:
    return _upsert_dimension(spark, tables_dir, "d_craftsman", load_ts, out_dir)


def upsert_products(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                    out_dir: str | None = None) -> DataFrame:
    return _upsert_dimension(spark, tables_dir, "d_product", load_ts, out_dir)


def resolve_surrogate_keys(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                           out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "load")
    staged = load.stage_to(spark, read_sources(spark, tables_dir), out_dir)
    (d_craftsman, d_product, d_customer), _, _ = load.run_dimension_load(
        spark, staged, read_star(spark, tables_dir), load_ts, out_dir)
    return load.resolved_facts(staged, d_craftsman, d_customer, d_product)


def run_load(spark: SparkSession, tables_dir: str, load_ts: dt.datetime, out_dir: str | None = None,
             touch_unchanged: bool = False) -> load.LoadResult:
    """The whole load from the sources and star in ``tables_dir`` into ``out_dir`` (a new folder by default)."""
    out_dir = out_dir or new_run_dir(spark, "load")
    return load.run_load(spark, read_sources(spark, tables_dir), read_star(spark, tables_dir), load_ts, out_dir,
                         touch_unchanged)


def load_warehouse(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                   out_dir: str | None = None) -> DataFrame:
    return run_load(spark, tables_dir, load_ts, out_dir).star.f_order


def upsert_orders(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                  out_dir: str | None = None) -> DataFrame:
    return run_load(spark, tables_dir, load_ts, out_dir).star.f_order


def load_rejects(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                 out_dir: str | None = None) -> DataFrame:
    return run_load(spark, tables_dir, load_ts, out_dir).rejects


def reconcile_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile_source_orders(read_sources(spark, tables_dir), read_star(spark, tables_dir))


def split_customers(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Load the warehouse and look for customers whose orders it splits."""
    return spellings.split_customers(run_load(spark, tables_dir, load_ts).star)


def load_merge_counts(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS,
                      out_dir: str | None = None) -> DataFrame:
    return run_load(spark, tables_dir, load_ts, out_dir).merge_counts



# --- the incremental refresh -------------------------------------------------------------------

def extract_delta(spark: SparkSession, tables_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    return refresh.extract_delta(read_star(spark, tables_dir), watermark)


def affected_customers(spark: SparkSession, tables_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    return refresh.affected_customers(read_star(spark, tables_dir), watermark)


def advance_watermark(spark: SparkSession, tables_dir: str, watermark=DEFAULT_WATERMARK,
                      log_path: str | None = None) -> DataFrame:
    """Move the log at ``log_path`` on, or a new log that starts from ``watermark``."""
    if log_path is None:
        log_path = f"{new_run_dir(spark, 'watermark')}/load_dates_customers_report_datamart"
        write_table(spark.createDataFrame([(1, watermark)], WATERMARK_SCHEMA), log_path)
    return refresh.advance_watermark(spark, read_star(spark, tables_dir), log_path)


def report_upsert_actions(spark: SparkSession, tables_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    return refresh.report_upsert_actions(read_star(spark, tables_dir), watermark)


def report_consistency_check(spark: SparkSession, tables_dir: str, watermark=DEFAULT_WATERMARK) -> DataFrame:
    return refresh.report_consistency_check(read_star(spark, tables_dir), watermark)


def refresh_report_full(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create an empty report and log under ``out_dir``, refresh once from the empty log, return the report."""
    out_dir = out_dir or new_run_dir(spark, "refresh")
    report_path, log_path = f"{out_dir}/report_initial", f"{out_dir}/load_dates_customers_report_datamart"
    reset_table(spark, report_path, REPORT_SCHEMA)
    reset_table(spark, log_path, WATERMARK_SCHEMA)
    star = read_star(spark, tables_dir)
    refreshed_path = f"{out_dir}/customers_report_datamart"
    rows = refresh.refresh_report(spark, star, report_path, log_path, refreshed_path, f"{out_dir}/report_violations")
    if rows.isEmpty():
        return scan_table(spark, report_path, REPORT_SCHEMA)
    return scan_table(spark, refreshed_path, REPORT_SCHEMA)


# --- history of the sources ---------------------------------------------------------------------

def order_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "order_extracts"), ORDER_EXTRACTS)


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record the sources have had, with the days on which it was valid."""
    return history.record_history(read_sources(spark, tables_dir), order_extracts(spark, tables_dir))


def stage_source_changes(spark: SparkSession, tables_dir: str, before: dt.date = DEFAULT_AS_OF,
                         after: dt.date = DEFAULT_LOAD_TS.date()) -> DataFrame:
    """Order records that the sources gained or lost between two days."""
    return history.source_changes(read_sources(spark, tables_dir), order_extracts(spark, tables_dir), before, after)


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_history(history.records_by_first_day(read_sources(spark, tables_dir), order_extracts(spark, tables_dir)))


def replay_daily_loads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the star from nothing, day by day of the extracts' history; returns its facts."""
    records = stored(record_history(spark, tables_dir), "record-history", compression="zstd")
    return replay.replay_daily_loads(spark, records, out_dir or new_run_dir(spark, "replay")).f_order


# --- identity resolution -----------------------------------------------------------------------

def customer_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_links(read_sources(spark, tables_dir))


def craftsman_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.craftsman_identity_links(read_sources(spark, tables_dir))


# --- approximate answers and samples -----------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_facts(spark, tables_dir))


def approx_median_completion_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_completion_monthly(_facts(spark, tables_dir))


def approx_heavy_craftsmen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_craftsmen(_facts(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(read_star(spark, tables_dir))


def sample_orders_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return approx.sample_orders_by_month(_facts(spark, tables_dir), fraction, seed)
