"""Named queries over a folder of source tables.

Each function takes a session and the folder holding the twelve
``<table>.parquet`` sources, and returns a DataFrame. Queries that store
something (the report, its run log, a quarantine) write under a fresh folder
inside the cluster's shared work folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import audits, baskets, estimates, ledger, outliers, report, summaries
from nightledger.operators.orders import routing
from nightledger.plans.jobs import FULL, run_report
from nightledger.session import fresh_dir, shared_dir
from nightledger.sources.store import ReportStore
from nightledger.sources.tables import read_sources

# The header table inside a source folder, be it one file or a folder of files. It is a pattern,
# because a stream opens a single file only through one.
HEADER_TABLE = "{customer_order.parquet}"
HEADER_FILES = "*"
# A backlog is taken in few batches, because each one goes through all that came before.
FILES_PER_BATCH = 1_000


def _src(spark: SparkSession, location: str):
    return read_sources(spark, location)


def _full(spark: SparkSession, location: str) -> DataFrame:
    return report.full_report(_src(spark, location))


def _sales(spark: SparkSession, location: str) -> DataFrame:
    """The report's sale rows, without building its returns."""
    return report.build_report(_src(spark, location), kinds=("sale",))


def _lines(spark: SparkSession, location: str) -> DataFrame:
    return report.report_lines(_src(spark, location))


# Report branches -----------------------------------------------------------


def stock_sales(spark: SparkSession, location: str) -> DataFrame:
    return report.stock_sales(_src(spark, location))


def purchase_sales(spark: SparkSession, location: str) -> DataFrame:
    return report.purchase_sales(_src(spark, location))


def transfer_sales(spark: SparkSession, location: str) -> DataFrame:
    return report.transfer_sales(_src(spark, location))


def stock_returns(spark: SparkSession, location: str) -> DataFrame:
    return report.stock_returns(_src(spark, location))


def purchase_returns(spark: SparkSession, location: str) -> DataFrame:
    return report.purchase_returns(_src(spark, location))


def transfer_returns(spark: SparkSession, location: str) -> DataFrame:
    return report.transfer_returns(_src(spark, location))


def full_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the report into a fresh store and read the committed report back."""
    store = ReportStore(spark, fresh_dir(spark, "eod-report"))
    run_report(store, _src(spark, location), FULL)
    return store.read()


def run_step_log(spark: SparkSession, location: str, clock=None) -> DataFrame:
    """Run one full rebuild and return the progress markers it appended."""
    store = ReportStore(spark, fresh_dir(spark, "eod-report"))
    kwargs = {} if clock is None else {"clock": clock}
    run_report(store, _src(spark, location), FULL, by_branch=True, **kwargs)
    return store.run_log()


def source_load_and_validate(spark: SparkSession, location: str) -> DataFrame:
    """Failing-row counts per table and check; dangling rows are written to a
    quarantine folder per table."""
    src = _src(spark, location)
    audits.quarantine(src, fresh_dir(spark, "quarantine"))
    return audits.validation_counts(src)


# Routing, scope and lineage ------------------------------------------------------


def eligible_order_routing(spark: SparkSession, location: str) -> DataFrame:
    return routing(_src(spark, location))


def return_parent_line_match(spark: SparkSession, location: str) -> DataFrame:
    return audits.return_parent_line_match(_src(spark, location))


def return_lag_days(spark: SparkSession, location: str) -> DataFrame:
    return audits.return_lag_days(_src(spark, location))


def daily_change_volume(spark: SparkSession, location: str) -> DataFrame:
    return audits.daily_change_volume(_src(spark, location))


# Summaries over the report -----------------------------------------------------


def cost_tier_distribution(spark: SparkSession, location: str) -> DataFrame:
    return summaries.cost_tier_distribution(_lines(spark, location))


def daily_store_sales_margin(spark: SparkSession, location: str) -> DataFrame:
    return summaries.daily_store_sales_margin(_full(spark, location))


def part_margin_summary(spark: SparkSession, location: str) -> DataFrame:
    return summaries.part_margin_summary(_full(spark, location))


def vendor_spend_by_month(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return summaries.vendor_spend_by_month(report.report_lines(src, channels=("purchase",)))


def return_rate_by_part(spark: SparkSession, location: str) -> DataFrame:
    return summaries.return_rate_by_part(_full(spark, location))


def customer_level_summary(spark: SparkSession, location: str) -> DataFrame:
    return summaries.customer_level_summary(_full(spark, location))


def top_parts_per_store(spark: SparkSession, location: str) -> DataFrame:
    return summaries.top_parts_per_store(_sales(spark, location))


def running_store_sales(spark: SparkSession, location: str) -> DataFrame:
    return summaries.running_store_sales(_sales(spark, location))


def channel_mix_by_store(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return summaries.channel_mix_by_store(report.report_lines(src, kinds=("sale",)))


def transfer_flow_between_stores(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return summaries.transfer_flow_between_stores(
        report.report_lines(src, kinds=("sale",), channels=("transfer",))
    )


def customer_history_summary(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return summaries.customer_history_summary(src, report.build_report(src, kinds=("sale",)))


def discount_by_store_month(spark: SparkSession, location: str) -> DataFrame:
    return summaries.discount_by_store_month(_src(spark, location))


def price_override_summary(spark: SparkSession, location: str) -> DataFrame:
    return summaries.price_override_summary(_src(spark, location))


def header_line_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return summaries.header_line_total_reconciliation(_src(spark, location))


def stock_cost_drift(spark: SparkSession, location: str) -> DataFrame:
    return summaries.stock_cost_drift(_src(spark, location))


def vendor_invoice_price_variance(spark: SparkSession, location: str) -> DataFrame:
    return summaries.vendor_invoice_price_variance(_src(spark, location))


def hot_stock_concentration(spark: SparkSession, location: str) -> DataFrame:
    return summaries.hot_stock_concentration(_src(spark, location))


def unreceived_transfer_lines(spark: SparkSession, location: str) -> DataFrame:
    return audits.unreceived_transfer_lines(_src(spark, location))


def order_status_funnel(spark: SparkSession, location: str) -> DataFrame:
    return audits.order_status_funnel(_src(spark, location))


def delivery_status_mix(spark: SparkSession, location: str) -> DataFrame:
    return audits.delivery_status_mix(_src(spark, location))


# Audits ----------------------------------------------------------------------


def unreported_order_audit(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return audits.unreported_orders(src, report.full_report(src))


def orphan_reference_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.orphan_references(_src(spark, location))


def duplicate_source_rows(spark: SparkSession, location: str) -> DataFrame:
    return audits.duplicate_source_rows(_src(spark, location))


def report_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return audits.report_fanout(report.report_lines(src), src)


def returns_of_ineligible_sales(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return audits.returns_of_ineligible_sales(report.build_report(src, kinds=("return",)))


def flag_value_profile(spark: SparkSession, location: str) -> DataFrame:
    return audits.flag_value_profile(_src(spark, location))


def header_version_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return audits.header_version_conflicts(_src(spark, location))


def latest_order_header_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return audits.latest_order_headers(_src(spark, location))


# Lineage, estimates and the return model -------------------------------------------


def return_chain_root(spark: SparkSession, location: str) -> DataFrame:
    from nightledger.operators.chains import return_chain_roots

    shared_dir(spark)
    return return_chain_roots(_src(spark, location))


def approx_distinct_customers_by_store_day(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_distinct_customers(_src(spark, location))


def approx_line_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return estimates.approx_line_amount_quantiles(report.build_report(src, kinds=("sale",)))


def approx_top_parts_by_quantity(spark: SparkSession, location: str) -> DataFrame:
    return estimates.heavy_hitter_parts(_src(spark, location))


def sampled_store_margin_estimate(spark: SparkSession, location: str) -> DataFrame:
    return estimates.sampled_store_margin(_full(spark, location))


def return_likelihood_model(spark: SparkSession, location: str) -> DataFrame:
    from nightledger.operators.model import return_likelihood

    return return_likelihood(_src(spark, location))


# Analyses ------------------------------------------------------------------------


def parts_bought_together(spark: SparkSession, location: str) -> DataFrame:
    shared_dir(spark)
    return baskets.parts_bought_together(_src(spark, location))


def price_outlier_lines(spark: SparkSession, location: str) -> DataFrame:
    shared_dir(spark)
    return outliers.price_outliers(_src(spark, location))


def order_line_ledger(spark: SparkSession, location: str) -> DataFrame:
    return ledger.order_line_ledger(_lines(spark, location))


def month_close_adjustments(spark: SparkSession, location: str) -> DataFrame:
    return ledger.month_close_adjustments(_lines(spark, location))


def purchase_three_way_match(spark: SparkSession, location: str) -> DataFrame:
    return ledger.purchase_match(_src(spark, location))


# Streams -----------------------------------------------------------------------


def streaming_store_day_totals(spark: SparkSession, location: str) -> DataFrame:
    from nightledger.streaming.headers import run_store_day_totals

    work = fresh_dir(spark, "stream-totals")
    headers = f"{location.rstrip('/')}/{HEADER_TABLE}"
    return run_store_day_totals(
        spark, headers, f"{work}/out", f"{work}/checkpoint", HEADER_FILES, FILES_PER_BATCH
    )


def streaming_return_matching(spark: SparkSession, location: str) -> DataFrame:
    from nightledger.streaming.headers import run_return_matching

    work = fresh_dir(spark, "stream-returns")
    headers = f"{location.rstrip('/')}/{HEADER_TABLE}"
    return run_return_matching(
        spark, headers, f"{work}/out", f"{work}/checkpoint", HEADER_FILES, FILES_PER_BATCH
    )


def streaming_report_maintenance(spark: SparkSession, location: str) -> DataFrame:
    from nightledger.streaming.headers import maintain_report

    work = fresh_dir(spark, "stream-report")
    store = ReportStore(spark, f"{work}/report")
    maintain_report(
        spark,
        _src(spark, location),
        f"{location.rstrip('/')}/{HEADER_TABLE}",
        store,
        f"{work}/seen",
        f"{work}/checkpoint",
        HEADER_FILES,
        FILES_PER_BATCH,
    )
    return store.read()
