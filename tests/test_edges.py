"""Edge cases on small built tables: ties, nulls, NaN, empty inputs, literal matching."""

import pytest
from pyspark.errors import PySparkException

from lendscope.plans import budget, funding, matching, poverty, quality, rankings, report
from rows import loan, loans_df, mpi_df, partners_df


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pending_is_total_requested_minus_total_funded(spark):
    loans = loans_df(spark, [loan(1, "Chad", loan_amount=100, funded=40), loan(2, "Chad", loan_amount=50)])
    mpi = mpi_df(spark, [("Chad", "Lac", "Africa", 0.7)])
    assert rows(poverty.poorest_country_funding(loans, mpi)) == [("Chad", 2, 150, 40, 110)]


def test_poorest_region_skips_null_and_nan_and_breaks_ties(spark):
    mpi = mpi_df(spark, [
        ("Niger", "B", "Africa", 0.9), ("Chad", "Z", "Africa", 0.9), ("Chad", "A", None, 0.9),
        ("Mali", "X", "Africa", float("nan")), ("Peru", "Y", "Andes", None),
    ])
    assert rows(poverty.poorest_region(mpi)) == [("Chad", "A", None, 0.9)]
    top = rows(poverty.poorest_regions_top_k(mpi, 10))
    assert [r[:3] for r in top] == [(1, "Chad", "A"), (2, "Chad", "Z"), (3, "Niger", "B")]


def test_poorest_region_empty_when_no_usable_index(spark):
    mpi = mpi_df(spark, [("Mali", "X", "Africa", float("nan"))])
    loans = loans_df(spark, [loan(1, "Mali", "Food", 10, 5)])
    assert rows(poverty.poorest_region(mpi)) == []
    assert rows(poverty.poorest_country_funding(loans, mpi)) == []


def test_world_region_rank_is_competition_rank(spark):
    mpi = mpi_df(spark, [
        ("A", "r1", "W", 0.5), ("A", "r2", "W", 0.9), ("B", "r", "W", 0.9), ("C", "r", "W", 0.2),
        ("D", "r", None, 0.99),
    ])
    got = {r.country: (r.region, r.rank_in_world_region) for r in poverty.poorest_region_per_country(mpi).collect()}
    assert got == {"A": ("r2", 1), "B": ("r", 1), "C": ("r", 3), "D": ("r", None)}


def test_closest_to_funded_ranks_on_stored_gap_and_reports_recomputed(spark):
    loans = loans_df(spark, [
        loan(1, "P", "Food", 600, 575, needed=25, rating=2.5, popularity=10),
        loan(2, "P", "Food", 600, 575, needed=25, rating=2.5, popularity=90, name="Gloria"),
        loan(3, "P", "Food", 600, 575, needed=25, rating=2.0, popularity=99),
        loan(4, "P", "Food", 500, 500, needed=None, rating=5.0),
        loan(5, "P", "Food", 700, 100, needed=30, rating=None),
    ])
    assert rows(funding.closest_to_funded(loans)) == [(2, "Gloria", 600, 575, 25, 50.0, "P", "Food")]
    disagree = loans_df(spark, [loan(7, "P", "F", 900, 100, needed=-5, rating=1.0), loan(8, "P", "F", 10, 10, rating=5.0)])
    assert rows(funding.closest_to_funded(disagree))[0][:5] == (7, None, 900, 100, 800)
    assert rows(funding.total_amount_needed(disagree)) == [(-5,)]


def test_over_funded_loan_wins_and_percentage_keeps_operation_order(spark):
    loans = loans_df(spark, [loan(1, "P", "F", 100, 100, rating=5.0), loan(2, "P", "F", 100, 150, rating=2.9)])
    got = rows(funding.closest_to_funded(loans))[0]
    assert got[0] == 2 and got[4] == -50 and got[5] == 2.9 / 5 * 100


def test_empty_loans(spark):
    loans = loans_df(spark, [])
    assert rows(funding.total_amount_needed(loans)) == [(0,)]
    assert rows(funding.min_amount_needed(loans)) == [(None,)]
    assert rows(funding.closest_to_funded(loans)) == []
    assert rows(rankings.top_sector(loans)) == []
    assert rows(rankings.top_rated_country_loans(loans)) == []
    partners = partners_df(spark, [(1, "L", "Food", "P", 3)])
    assert rows(matching.sector_specialist_count(partners, loans)) == [(None, 0)]


def test_overflowing_gap_raises(spark):
    loans = loans_df(spark, [loan(1, "P", "F", 2147483647, -1, needed=0)])
    with pytest.raises(PySparkException):
        funding.with_amount_needed(loans).collect()


def test_sector_ties_and_nulls(spark):
    loans = loans_df(spark, [
        loan(1, "K", "Retail"), loan(2, "K", "Food"), loan(3, "K", None), loan(4, "K", None), loan(5, None, "Food"),
        loan(6, "K", "Retail"),
    ])
    assert rows(rankings.top_sector(loans)) == [("Food", 2)]
    assert rows(rankings.country_top_sector(loans, "K")) == [("K", "Retail", 2)]
    assert rows(rankings.top_sector_per_country(loans)) == [("K", "Retail", 2)]


def test_unrated_sector_is_not_ranked_but_counts(spark):
    loans = loans_df(spark, [
        loan(1, "A", "Arts", rating=None), loan(2, "A", "Food", rating=2.0), loan(3, "B", "Food", rating=3.0),
    ])
    assert rows(rankings.lowest_rated_sector(loans)) == [("Food", 2.5)]
    summary = {r.business_sector: (r.loan_count, r.rated_count, r.rating_rank) for r in
               rankings.sector_rating_summary(loans).collect()}
    assert summary == {"Arts": (1, 0, None), "Food": (2, 2, 1)}


def test_top_rated_picks_fewest_and_most(spark):
    data = []
    for country, n, rating in [("Peru", 3, 5.0), ("Georgia", 2, 4.5), ("Samoa", 4, 4.0), ("Fiji", 1, 3.5)]:
        data += [loan(len(data) + i, country, "Retail", rating=rating) for i in range(n)]
    data.append(loan(99, "Samoa", "Retail", rating=None))
    loans = loans_df(spark, data)
    assert [r.country for r in rankings.top_rated_countries(loans).collect()] == ["Peru", "Georgia", "Samoa"]
    assert rows(rankings.top_rated_country_loans(loans)) == [("Georgia", 2)]
    assert rows(rankings.top_rated_country_loans(loans, pick="most")) == [("Samoa", 5)]
    two = loans_df(spark, data[:5])
    assert rows(rankings.top_rated_country_loans(two)) == [("Georgia", 2)]


def test_lenders_rank_rows_not_totals_and_match_literally(spark):
    loans = loans_df(spark, [loan(i, "Chad", "Food") for i in range(3)] + [loan(9, "Chad", "Retail")])
    mpi = mpi_df(spark, [("Chad", "Lac", "Africa", 0.744)])
    partners = partners_df(spark, [
        (1, "Turame", "Food", "Chad", 40), (1, "Turame", "Food", "Burundi", 2228),
        (2, "Babban", "Food", "Nigeria", 5000), (3, "L1", "Food", "Chad", 30), (3, "L1", "Food", "Chad", 25),
    ])
    recs = rows(matching.recommend_lenders(partners, loans, mpi))
    assert sorted(recs) == [("global", "Babban", "Food", 5000), ("local", "Turame", "Food", 40)]
    assert rows(matching.most_likely_lender(partners, loans, mpi)) == [("Turame", "Food", 2228)]
    assert rows(matching.most_likely_lender(partners, loans, mpi, include_global=True)) == [("Babban", "Food", 5000)]


def test_no_local_lender(spark):
    loans = loans_df(spark, [loan(1, "Chad", "Food")])
    mpi = mpi_df(spark, [("Chad", "Lac", "Africa", 0.7)])
    partners = partners_df(spark, [(2, "B", "Food", "Niger", 9)])
    assert rows(matching.recommend_lenders(partners, loans, mpi)) == [("global", "B", "Food", 9)]
    assert rows(matching.most_likely_lender(partners, loans, mpi)) == []


def test_specialists_match_case_sensitive_literal_substrings(spark):
    loans = loans_df(spark, [loan(1, "K", "Agriculture"), loan(2, "K", "A_B"), loan(3, "K", "Arts (misc)"),
                             loan(4, "K", "Agriculture")])
    partners = partners_df(spark, [
        (10, "L2", "Agriculture", "K", 5), (11, "L2b", "Agriculture", "P", 5), (20, "L3", "Rural Agriculture", "K", 5),
        (21, "L4", "agriculture", "K", 5), (30, "L5", "AxB", "K", 1), (31, "L6", "Big A_B plan", "K", 1),
        (32, "L7", "Arts (misc) fund", "K", 1), (None, "L8", "Agriculture", "K", 1),
    ])
    assert rows(matching.sector_specialist_count(partners, loans)) == [("Agriculture", 3)]
    counts = dict(rows(matching.specialist_counts_by_sector(partners, loans)))
    assert counts == {"Agriculture": 3, "A_B": 1, "Arts (misc)": 1}


def test_apostrophes_match_literally(spark):
    loans = loans_df(spark, [loan(1, "Cote D'Ivoire", "Food", 10, 5)])
    mpi = mpi_df(spark, [("Cote D'Ivoire", "R", "W", 0.5)])
    assert rows(poverty.poorest_country_funding(loans, mpi)) == [("Cote D'Ivoire", 1, 10, 5, 5)]


def test_budget_stops_at_first_loan_that_does_not_fit(spark):
    loans = loans_df(spark, [
        loan(1, needed=400, rating=1.0), loan(2, needed=400, rating=2.0), loan(3, needed=300),
        loan(4, needed=250), loan(4, needed=100), loan(5, needed=0), loan(6, needed=-5),
    ])
    got = rows(budget.budget_allocation_closest_first(loans, 1000))
    assert got == [(4, 100, 1, 100), (3, 300, 2, 400), (2, 400, 3, 800)]
    assert rows(budget.budget_allocation_closest_first(loans, 50)) == []


def test_repeats_and_snapshots(spark):
    nan_row = loan(2, "P", "F", 10, 5, rating=float("nan"))
    loans = loans_df(spark, [loan(1, "P", "F", 10, 5), loan(1, "P", "F", 10, 5), loan(1, "P", "F", 10, 8),
                             nan_row, nan_row, loan(3, "P", "F", 10, None), loan(3, "P", "F", 10, None)])
    assert sorted(rows(quality.repeated_loan_ids(loans))) == [(1, 3, 2, 5, 8), (2, 2, 1, 5, 5), (3, 2, 1, None, None)]
    assert quality.distinct_loan_rows(loans).count() == 4
    current = {r.loan_id: r.funded_amount for r in quality.loan_current_snapshot(loans).collect()}
    assert current == {1: 8, 2: 5, 3: None}


def test_null_profile_counts_blanks_and_nans(spark):
    loans = loans_df(spark, [loan(1, " ", "", rating=float("nan")), loan(2, None, "F", rating=None)])
    got = {r.column_name: tuple(r)[1:] for r in quality.loan_null_profile(loans).collect()}
    assert got["country"] == (2, 1, 1, 0)
    assert got["business_sector"] == (2, 0, 1, 0)
    assert got["borrower_rating"] == (2, 1, 0, 1)
    assert len(got) == 13


def test_report_formats_means_and_states_missing_answers(spark):
    loans = loans_df(spark, [loan(1, "K", "Food", rating=2.0), loan(2, "K", "Food", rating=2.25),
                             loan(3, "K", "Arts", rating=2.125), loan(4, "K", "Arts", rating=2.125)])
    mpi = mpi_df(spark, [("Nowhere", "R", "W", 0.5)])
    partners = partners_df(spark, [(1, "L", "Other", "K", 1)])
    answers = dict(rows(report.nine_question_report(spark, loans, partners, mpi)))
    assert sorted(answers) == list(range(1, 10))
    assert "Arts" in answers[8] and answers[8].endswith(": 2.12")
    assert "no loans" in answers[2]
    assert "Nowhere" in answers[1]
    assert spark.table("loan_requests").count() == 4


def test_two_decimal_format(spark):
    df = spark.createDataFrame([(2.0,), (2.125,), (2.675,)], "x double")
    assert [r[0] for r in df.select(report.two_decimals("x")).collect()] == ["2", "2.12", "2.67"]


def test_conform_binds_by_name(spark):
    from lendscope.schemas import POVERTY_SCHEMA, conform
    df = spark.createDataFrame([("0.5", "W", "R", "C", "x")], "MPI string, world_region string, region string, country string, extra string")
    assert rows(conform(df, POVERTY_SCHEMA)) == [("C", "R", "W", 0.5)]
    with pytest.raises(ValueError):
        conform(df.drop("region"), POVERTY_SCHEMA)


def test_group_best_row_orders_nan_like_a_sort(spark):
    from lendscope.operators.ranking import top_per_group, top_rows

    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 2, float("nan")), ("a", 3, None), ("b", 4, 1.0), ("b", 5, 3.0)],
        "g string, id int, v double",
    )
    order = [("v", "desc"), "id"]
    per_group = {r.g: r.id for r in top_per_group(df, ["g"], order, ["id"]).collect()}
    for group, best in per_group.items():
        assert best == top_rows(df.where(df.g == group), order, 1).collect()[0].id
    assert per_group == {"a": 2, "b": 5}


def test_specialist_count_is_zero_when_no_theme_matches(spark):
    loans = loans_df(spark, [loan(1, "K", "Food"), loan(2, "K", "Food")])
    partners = partners_df(spark, [(1, "L", "Retail", "K", 3), (2, "M", "food", "K", 1)])
    assert rows(matching.sector_specialist_count(partners, loans)) == [("Food", 0)]
    assert rows(matching.specialist_counts_by_sector(partners, loans)) == [("Food", 0)]
    assert rows(matching.sector_specialist_count(partners_df(spark, []), loans)) == [("Food", 0)]


def test_third_place_tie_goes_to_the_smaller_name(spark):
    data = [loan(1, "Aa", "F", rating=5.0), loan(2, "Bb", "F", rating=4.0), loan(3, "Dd", "F", rating=3.0),
            loan(4, "Cc", "F", rating=3.0), loan(5, "Cc", "F", rating=3.0), loan(6, "Ee", "F", rating=1.0)]
    for parts in (1, 4):
        loans = loans_df(spark, data).repartition(parts)
        assert [r.country for r in rankings.top_rated_countries(loans).collect()] == ["Aa", "Bb", "Cc"]
        assert rows(rankings.top_rated_country_loans(loans, pick="most")) == [("Cc", 2)]


def test_lender_concentration_ties_and_zero_totals(spark):
    from lendscope.plans import lenders

    partners = partners_df(spark, [
        (2, "B", "Food", "K", 30), (1, "A", "Food", "K", 10), (1, "A", "Retail", "K", 20),
        (3, "C", "Food", "Z", 0), (4, "D", "Food", "Z", None), (None, "E", "Food", "K", 99),
        (5, "F", "Food", None, 7),
    ])
    got = {r.country: tuple(r)[1:] for r in lenders.lender_concentration_by_country(partners).collect()}
    assert got["K"] == (2, 60, 1, 0.5, 0.5)
    assert got["Z"] == (1, 0, 3, None, None)
    assert set(got) == {"K", "Z"}
