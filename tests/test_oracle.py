"""Each named query against its reference SQL, on a regular and a dirty data folder."""

import pytest

from lendscope import entrypoints as E
from lendscope.plans import budget, calendar, deliveries, funding, history, labels, lenders, matching, poverty, quality, rankings, release

from oracle import assert_same_rows

CASES = {
    "poorest_region": (E.poorest_region, poverty.POOREST_REGION_SQL),
    "poorest_regions_top_k": (E.poorest_regions_top_k, poverty.POOREST_REGIONS_TOP_10_SQL),
    "poorest_country_funding": (E.poorest_country_funding, poverty.POOREST_COUNTRY_FUNDING_SQL),
    "poorest_region_per_country": (E.poorest_region_per_country, poverty.POOREST_REGION_PER_COUNTRY_SQL),
    "poverty_vs_pending_funding": (E.poverty_vs_pending_funding, poverty.POVERTY_VS_PENDING_FUNDING_SQL),
    "funding_by_world_region": (E.funding_by_world_region, poverty.FUNDING_BY_WORLD_REGION_SQL),
    "with_amount_needed": (E.with_amount_needed, funding.WITH_AMOUNT_NEEDED_SQL),
    "total_amount_needed": (E.total_amount_needed, funding.TOTAL_AMOUNT_NEEDED_SQL),
    "min_amount_needed": (E.min_amount_needed, funding.MIN_AMOUNT_NEEDED_SQL),
    "closest_to_funded": (E.closest_to_funded, funding.CLOSEST_TO_FUNDED_SQL),
    "closest_to_funded_top_k": (E.closest_to_funded_top_k, funding.CLOSEST_TO_FUNDED_TOP_10_SQL),
    "closest_to_funded_per_country": (
        E.closest_to_funded_per_country,
        funding.CLOSEST_TO_FUNDED_PER_COUNTRY_SQL,
    ),
    "funding_by_country": (E.funding_by_country, funding.FUNDING_BY_COUNTRY_SQL),
    "amount_needed_mismatches": (E.amount_needed_mismatches, funding.AMOUNT_NEEDED_MISMATCHES_SQL),
    "budget_allocation_closest_first": (
        E.budget_allocation_closest_first,
        budget.BUDGET_ALLOCATION_SQL,
    ),
    "monthly_loan_volume": (E.monthly_loan_volume, calendar.MONTHLY_LOAN_VOLUME_SQL),
    "top_sector": (E.top_sector, rankings.TOP_SECTOR_SQL),
    "sector_loan_counts": (E.sector_loan_counts, rankings.SECTOR_LOAN_COUNTS_SQL),
    "country_top_sector": (E.country_top_sector, rankings.COUNTRY_TOP_SECTOR_SQL),
    "top_sector_per_country": (E.top_sector_per_country, rankings.TOP_SECTOR_PER_COUNTRY_SQL),
    "lowest_rated_sector": (E.lowest_rated_sector, rankings.LOWEST_RATED_SECTOR_SQL),
    "sector_rating_summary": (E.sector_rating_summary, rankings.SECTOR_RATING_SUMMARY_SQL),
    "top_rated_countries": (E.top_rated_countries, rankings.TOP_RATED_COUNTRIES_SQL),
    "top_rated_country_loans": (E.top_rated_country_loans, rankings.TOP_RATED_COUNTRY_LOANS_SQL),
    "top_rated_country_most_loans": (
        E.top_rated_country_most_loans,
        rankings.TOP_RATED_COUNTRY_MOST_LOANS_SQL,
    ),
    "country_rating_ranking": (E.country_rating_ranking, rankings.COUNTRY_RATING_RANKING_SQL),
    "rating_rollup_country_sector": (
        E.rating_rollup_country_sector,
        rankings.RATING_ROLLUP_COUNTRY_SECTOR_SQL,
    ),
    "sector_money_needed_by_country": (
        E.sector_money_needed_by_country,
        rankings.SECTOR_MONEY_NEEDED_BY_COUNTRY_SQL,
    ),
    "top_local_lender": (E.top_local_lender, matching.TOP_LOCAL_LENDER_SQL),
    "top_global_lender": (E.top_global_lender, matching.TOP_GLOBAL_LENDER_SQL),
    "recommend_lenders": (E.recommend_lenders, matching.RECOMMEND_LENDERS_SQL),
    "most_likely_lender": (E.most_likely_lender, matching.MOST_LIKELY_LENDER_SQL),
    "most_likely_lender_either": (E.most_likely_lender_either, matching.MOST_LIKELY_LENDER_EITHER_SQL),
    "sector_specialist_count": (E.sector_specialist_count, matching.SECTOR_SPECIALIST_COUNT_SQL),
    "specialist_counts_by_sector": (
        E.specialist_counts_by_sector,
        matching.SPECIALIST_COUNTS_BY_SECTOR_SQL,
    ),
    "top_lender_per_country_theme": (
        E.top_lender_per_country_theme,
        matching.TOP_LENDER_PER_COUNTRY_THEME_SQL,
    ),
    "lender_recommendations_by_country": (
        E.lender_recommendations_by_country,
        matching.LENDER_RECOMMENDATIONS_BY_COUNTRY_SQL,
    ),
    "uncovered_loan_sectors": (E.uncovered_loan_sectors, matching.UNCOVERED_LOAN_SECTORS_SQL),
    "sector_lender_match_by_country": (
        E.sector_lender_match_by_country,
        matching.SECTOR_LENDER_MATCH_BY_COUNTRY_SQL,
    ),
    "lender_lending_totals": (E.lender_lending_totals, lenders.LENDER_LENDING_TOTALS_SQL),
    "top_lender_by_amount_per_country": (
        E.top_lender_by_amount_per_country,
        lenders.TOP_LENDER_BY_AMOUNT_PER_COUNTRY_SQL,
    ),
    "partner_coverage_by_country": (E.partner_coverage_by_country, lenders.PARTNER_COVERAGE_BY_COUNTRY_SQL),
    "lender_concentration_by_country": (
        E.lender_concentration_by_country,
        lenders.LENDER_CONCENTRATION_BY_COUNTRY_SQL,
    ),
    "loan_null_profile": (E.loan_null_profile, quality.LOAN_NULL_PROFILE_SQL),
    "distinct_loan_rows": (E.distinct_loan_rows, quality.DISTINCT_LOAN_ROWS_SQL),
    "funding_backlog_by_day": (E.funding_backlog_by_day, history.FUNDING_BACKLOG_BY_DAY_SQL),
    "time_to_full_funding": (E.time_to_full_funding, history.TIME_TO_FULL_FUNDING_SQL),
    "sector_funding_speed": (E.sector_funding_speed, calendar.SECTOR_FUNDING_SPEED_SQL),
    "unusual_posting_days": (E.unusual_posting_days, calendar.UNUSUAL_POSTING_DAYS_SQL),
    "export_delivery_audit": (E.export_delivery_audit, deliveries.EXPORT_DELIVERY_AUDIT_SQL),
    "label_cleanup_job": (E.label_cleanup_job, labels.PREFERRED_SPELLINGS_SQL),
    "partner_poverty_reach": (E.partner_poverty_reach, lenders.PARTNER_POVERTY_REACH_SQL),
    "public_loan_release_job": (E.public_loan_release_job, release.PUBLIC_LOAN_RELEASE_SQL),
    "repeated_loan_ids": (E.repeated_loan_ids, quality.REPEATED_LOAN_IDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
