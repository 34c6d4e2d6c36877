"""Named queries over a data folder.

Each function takes a session and a folder holding the Parquet tables
(``loan_requests``, ``partner_themes``, ``poverty_regions``,
``export_lines``), loads what it needs, and returns the answer as a lazy
DataFrame. Questions that chain (poorest country, then its top sector, then
its lenders) pass earlier answers as broadcast one-row frames, so each
question is one plan and one action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import (
    approx,
    assignment,
    borrowers,
    budget,
    calendar,
    deliveries,
    funding,
    history,
    ingest,
    labels,
    lenders,
    matching,
    model,
    poverty,
    quality,
    rankings,
    release,
    report,
)
from lendscope.schemas import LOAN_COLUMNS
from lendscope.session import fresh_folder
from lendscope.sources import exports
from lendscope.sources.tables import (
    EXPORT_LINES_TABLE,
    LOANS_TABLE,
    read_export_lines,
    read_loan_table,
    read_manifest,
    read_partner_table,
    read_poverty_table,
    read_snapshots,
    table_path,
)
from lendscope.sources.versioned import read_latest


def _loans(spark: SparkSession, base: str) -> DataFrame:
    return read_loan_table(spark, base)


def _partners(spark: SparkSession, base: str) -> DataFrame:
    return read_partner_table(spark, base)


def _mpi(spark: SparkSession, base: str) -> DataFrame:
    return read_poverty_table(spark, base)


# --- poverty -----------------------------------------------------------------

def poorest_region(spark: SparkSession, base: str) -> DataFrame:
    return poverty.poorest_region(_mpi(spark, base))


def poorest_country_funding(spark: SparkSession, base: str) -> DataFrame:
    return poverty.poorest_country_funding(_loans(spark, base), _mpi(spark, base))


def poorest_region_per_country(spark: SparkSession, base: str) -> DataFrame:
    return poverty.poorest_region_per_country(_mpi(spark, base))


def poorest_regions_top_k(spark: SparkSession, base: str) -> DataFrame:
    return poverty.poorest_regions_top_k(_mpi(spark, base), 10)


def poverty_vs_pending_funding(spark: SparkSession, base: str) -> DataFrame:
    return poverty.poverty_vs_pending_funding(_mpi(spark, base), _loans(spark, base))


def funding_by_world_region(spark: SparkSession, base: str) -> DataFrame:
    return poverty.funding_by_world_region(_loans(spark, base), _mpi(spark, base))


# --- funding gaps ------------------------------------------------------------

def with_amount_needed(spark: SparkSession, base: str) -> DataFrame:
    return funding.with_amount_needed(_loans(spark, base))


def total_amount_needed(spark: SparkSession, base: str) -> DataFrame:
    return funding.total_amount_needed(_loans(spark, base))


def min_amount_needed(spark: SparkSession, base: str) -> DataFrame:
    return funding.min_amount_needed(_loans(spark, base))


def closest_to_funded(spark: SparkSession, base: str) -> DataFrame:
    return funding.closest_to_funded(_loans(spark, base))


def closest_to_funded_top_k(spark: SparkSession, base: str) -> DataFrame:
    return funding.closest_to_funded_top_k(_loans(spark, base), 10)


def closest_to_funded_per_country(spark: SparkSession, base: str) -> DataFrame:
    return funding.closest_to_funded_per_country(_loans(spark, base))


def funding_by_country(spark: SparkSession, base: str) -> DataFrame:
    return funding.funding_by_country(_loans(spark, base))


def amount_needed_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return funding.amount_needed_mismatches(_loans(spark, base))


def budget_allocation_closest_first(spark: SparkSession, base: str) -> DataFrame:
    return budget.budget_allocation_closest_first(_loans(spark, base), budget.DEFAULT_BUDGET)


def monthly_loan_volume(spark: SparkSession, base: str) -> DataFrame:
    return calendar.monthly_loan_volume(_loans(spark, base))


# --- demand and rating rankings ---------------------------------------------

def top_sector(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_sector(_loans(spark, base))


def sector_loan_counts(spark: SparkSession, base: str) -> DataFrame:
    return rankings.sector_loan_counts(_loans(spark, base))


def country_top_sector(spark: SparkSession, base: str) -> DataFrame:
    return rankings.country_top_sector(_loans(spark, base), poverty.poorest_country(_mpi(spark, base)))


def top_sector_per_country(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_sector_per_country(_loans(spark, base))


def lowest_rated_sector(spark: SparkSession, base: str) -> DataFrame:
    return rankings.lowest_rated_sector(_loans(spark, base))


def sector_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return rankings.sector_rating_summary(_loans(spark, base))


def top_rated_countries(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_rated_countries(_loans(spark, base), 3)


def top_rated_country_loans(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_rated_country_loans(_loans(spark, base), 3, "fewest")


def top_rated_country_most_loans(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_rated_country_loans(_loans(spark, base), 3, "most")


def country_rating_ranking(spark: SparkSession, base: str) -> DataFrame:
    return rankings.country_rating_ranking(_loans(spark, base))


def rating_rollup_country_sector(spark: SparkSession, base: str) -> DataFrame:
    return rankings.rating_rollup_country_sector(_loans(spark, base))


def sector_money_needed_by_country(spark: SparkSession, base: str) -> DataFrame:
    return rankings.sector_money_needed_by_country(_loans(spark, base))


# --- lender matching ---------------------------------------------------------

def _country_and_theme(spark: SparkSession, base: str):
    loans, mpi = _loans(spark, base), _mpi(spark, base)
    country = poverty.poorest_country(mpi)
    theme = rankings.country_top_sector(loans, country).select("business_sector")
    return loans, mpi, country, theme


def top_local_lender(spark: SparkSession, base: str) -> DataFrame:
    _, _, country, theme = _country_and_theme(spark, base)
    return matching.top_local_lender(_partners(spark, base), theme, country)


def top_global_lender(spark: SparkSession, base: str) -> DataFrame:
    _, _, _, theme = _country_and_theme(spark, base)
    return matching.top_global_lender(_partners(spark, base), theme)


def recommend_lenders(spark: SparkSession, base: str) -> DataFrame:
    return matching.recommend_lenders(_partners(spark, base), _loans(spark, base), _mpi(spark, base))


def most_likely_lender(spark: SparkSession, base: str) -> DataFrame:
    return matching.most_likely_lender(_partners(spark, base), _loans(spark, base), _mpi(spark, base))


def most_likely_lender_either(spark: SparkSession, base: str) -> DataFrame:
    return matching.most_likely_lender(
        _partners(spark, base), _loans(spark, base), _mpi(spark, base), include_global=True
    )


def sector_specialist_count(spark: SparkSession, base: str) -> DataFrame:
    return matching.sector_specialist_count(_partners(spark, base), _loans(spark, base))


def specialist_counts_by_sector(spark: SparkSession, base: str) -> DataFrame:
    return matching.specialist_counts_by_sector(_partners(spark, base), _loans(spark, base))


def top_lender_per_country_theme(spark: SparkSession, base: str) -> DataFrame:
    return matching.top_lender_per_country_theme(_partners(spark, base))


def lender_recommendations_by_country(spark: SparkSession, base: str) -> DataFrame:
    return matching.lender_recommendations_by_country(_partners(spark, base), _loans(spark, base))


def uncovered_loan_sectors(spark: SparkSession, base: str) -> DataFrame:
    return matching.uncovered_loan_sectors(_loans(spark, base), _partners(spark, base))


def sector_lender_match_by_country(spark: SparkSession, base: str) -> DataFrame:
    return matching.sector_lender_match_by_country(_loans(spark, base), _partners(spark, base))


# --- partners ----------------------------------------------------------------

def lender_lending_totals(spark: SparkSession, base: str) -> DataFrame:
    return lenders.lender_lending_totals(_partners(spark, base))


def top_lender_by_amount_per_country(spark: SparkSession, base: str) -> DataFrame:
    return lenders.top_lender_by_amount_per_country(_partners(spark, base))


def partner_coverage_by_country(spark: SparkSession, base: str) -> DataFrame:
    return lenders.partner_coverage_by_country(_partners(spark, base))


def lender_concentration_by_country(spark: SparkSession, base: str) -> DataFrame:
    return lenders.lender_concentration_by_country(_partners(spark, base))


def partner_poverty_reach(spark: SparkSession, base: str) -> DataFrame:
    return lenders.partner_poverty_reach(_partners(spark, base), _mpi(spark, base))


# --- data quality ------------------------------------------------------------

def loan_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.loan_null_profile(_loans(spark, base))


def repeated_loan_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_loan_ids(_loans(spark, base))


def distinct_loan_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.distinct_loan_rows(_loans(spark, base))


def loan_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return quality.loan_current_snapshot(_loans(spark, base))


def label_cleanup_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the three tables with one spelling per name into the shared work area; read the list of spellings."""
    tables = {"loan_requests": _loans(spark, base), "partner_themes": _partners(spark, base), "poverty_regions": _mpi(spark, base)}
    target = fresh_folder(spark, "clean-labels")
    labels.label_cleanup_job(tables, target)
    return spark.read.parquet(f"{target}/spellings.parquet")


# --- loans over time ---------------------------------------------------------

def funding_backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    return history.funding_backlog_by_day(_loans(spark, base), read_snapshots(spark, base))


def loan_snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    return history.loan_snapshot_history(read_snapshots(spark, base), ingest.newest_export_rows(read_export_lines(spark, base)))


def time_to_full_funding(spark: SparkSession, base: str) -> DataFrame:
    return history.time_to_full_funding(_loans(spark, base), read_snapshots(spark, base))


def sector_funding_speed(spark: SparkSession, base: str) -> DataFrame:
    return calendar.sector_funding_speed(_loans(spark, base))


def unusual_posting_days(spark: SparkSession, base: str) -> DataFrame:
    return calendar.unusual_posting_days(_loans(spark, base))


# --- estimates ---------------------------------------------------------------

def approx_distinct_borrowers_by_country(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_borrowers_by_country(_loans(spark, base))


def approx_sector_specialist_count(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_sector_specialist_count(_partners(spark, base), _loans(spark, base))


def funding_ratio_quantiles_by_sector(spark: SparkSession, base: str) -> DataFrame:
    return approx.funding_ratio_quantiles_by_sector(_loans(spark, base))


def approx_top_activities(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_activities(_loans(spark, base), 20)


# --- raw export files --------------------------------------------------------

def _read_exports(spark: SparkSession, base: str, kind: exports.ExportKind) -> DataFrame:
    """Typed rows of one kind of export file; the lines that can't be read are stored beside them."""
    folder = fresh_folder(spark, f"{kind.folder}-exports")
    ingest.read_exports_job(spark, table_path(base, EXPORT_LINES_TABLE), kind, f"{folder}/rows", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/rows")


def read_loan_files(spark: SparkSession, base: str) -> DataFrame:
    return _read_exports(spark, base, exports.LOANS)


def read_partner_files(spark: SparkSession, base: str) -> DataFrame:
    return _read_exports(spark, base, exports.PARTNERS)


def read_poverty_file(spark: SparkSession, base: str) -> DataFrame:
    return _read_exports(spark, base, exports.POVERTY)


def export_file_validation(spark: SparkSession, base: str) -> DataFrame:
    """Run the validation job (report and quarantine) into the shared work area; read the report."""
    folder = fresh_folder(spark, "export-validation")
    ingest.export_validation_job(
        spark, table_path(base, EXPORT_LINES_TABLE), f"{folder}/report", f"{folder}/quarantine"
    )
    return spark.read.parquet(f"{folder}/report")


def export_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.export_delivery_audit(read_export_lines(spark, base), read_manifest(spark, base))


def funding_gap_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch job into a new folder of the shared work area and read its output."""
    target = fresh_folder(spark, "funding-gap")
    ingest.funding_gap_job(spark, table_path(base, EXPORT_LINES_TABLE), target)
    return spark.read.parquet(target)


def loan_snapshot_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the export snapshots into a new versioned copy of the loan table and read it."""
    table = fresh_folder(spark, "loan-table")
    ingest.loan_snapshot_upsert_job(
        spark, table, table_path(base, EXPORT_LINES_TABLE), initial=table_path(base, LOANS_TABLE)
    )
    return read_latest(spark, table).select(*LOAN_COLUMNS)


def table_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the export files into copies of the three tables in the shared work area; read what changed."""
    tables = {"loan_requests": _loans(spark, base), "partner_themes": _partners(spark, base), "poverty_regions": _mpi(spark, base)}
    target = fresh_folder(spark, "refreshed-tables")
    ingest.table_refresh_job(spark, tables, read_export_lines(spark, base), target)
    return spark.read.parquet(f"{target}/changes.parquet")


# --- borrowers ---------------------------------------------------------------

def repeat_borrowers(spark: SparkSession, base: str) -> DataFrame:
    return borrowers.repeat_borrowers(_loans(spark, base))


def open_loan_assignment(spark: SparkSession, base: str) -> DataFrame:
    return assignment.open_loan_assignment(_loans(spark, base), _partners(spark, base))


def public_loan_release_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the rows fit for the public into the shared work area and read them."""
    target = fresh_folder(spark, "public-loans")
    release.public_loan_release_job(_loans(spark, base), target)
    return spark.read.parquet(target)


# --- report ------------------------------------------------------------------

def nine_question_report(spark: SparkSession, base: str) -> DataFrame:
    return report.nine_question_report(spark, _loans(spark, base), _partners(spark, base), _mpi(spark, base))


# --- model -------------------------------------------------------------------

def full_funding_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save (to a new folder of the shared work area) and evaluate the model."""
    return model.full_funding_model(_loans(spark, base), fresh_folder(spark, "full-funding-model"))
