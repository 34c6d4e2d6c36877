"""The nine questions on small invented tables built so each answer is known.

The rows are made up for the test. Decoys catch the likely misreadings:
a country with a higher mean poverty index than the poorest region's
country, a sector with more money but fewer loans, lenders that win only
when rows are totalled, near-miss ties in the closest-to-funded pick, a
lower-case theme that must not count as a specialist, and a country with
the fewest loans just outside the three best rated.
"""

import pytest

from lendscope.plans import funding, matching, poverty, rankings, report
from rows import loans_df, mpi_df, partners_df

# (copies, first loan_id, borrower, country, sector, requested, funded, rating, popularity)
LOAN_LINES = [
    (78, 100, "B1", "Chad", "Food", 500, 300, 3.0, 1),
    (1, 200, "B2", "Chad", "Retail", 61525, 3625, 3.0, 1),
    (1, 1952112, "Gloria", "Philippines", "Food", 600, 575, 2.5, 90),
    (1, 300, "B3", "Philippines", "Food", 600, 575, 2.5, 10),
    (1, 301, "B4", "Philippines", "Food", 600, 575, 2.0, 99),
    (11, 400, "B5", "Kenya", "Education", 500, 100, 2.0, 1),
    (1, 420, "B6", "Kenya", "Education", 500, 100, 2.5, 1),
    (3, 500, "B7", "Peru", "Retail", 500, 100, 5.0, 1),
    (2, 510, "B8", "Georgia", "Retail", 500, 100, 4.5, 1),
    (4, 520, "B9", "Samoa", "Retail", 500, 100, 4.0, 1),
    (1, 530, "B10", "Fiji", "Retail", 500, 100, 3.5, 1),
    (3289, 1000, "B11", "Kenya", "Agriculture", 500, 100, 3.0, 1),
]

# (copies, first partner_id, lender, theme, country, loans)
PARTNER_LINES = [
    (1, 1, "Turame Community Finance", "Food", "Chad", 40),
    (1, 1, "Turame Community Finance", "Food", "Burundi", 2228),
    (1, 2, "Babban Gona Farmers Organization", "Food", "Nigeria", 5000),
    (1, 3, "L1", "Food", "Chad", 30),
    (1, 3, "L1", "Food", "Chad", 25),
    (7, 10, "L2", "Agriculture", "Kenya", 5),
    (1, 10, "L2", "Agriculture", "Peru", 5),
    (1, 20, "L3", "Rural Agriculture", "Kenya", 5),
    (1, 21, "L4", "agriculture", "Kenya", 5),
]


@pytest.fixture(scope="module")
def tables(spark):
    loans = []
    for n, first, name, country, sector, requested, funded, rating, popularity in LOAN_LINES:
        for i in range(n):
            loans.append((first + i, name, popularity, requested, funded, requested - funded, None, None, None,
                          rating, country, sector, None))
    partners = [(first + i, lender, theme, country, count)
                for n, first, lender, theme, country, count in PARTNER_LINES for i in range(n)]
    mpi = [("Chad", "Lac", "Sub-Saharan Africa", 0.744), ("Chad", "Kanem", "Sub-Saharan Africa", 0.3),
           ("Niger", "Maradi", "Sub-Saharan Africa", 0.7)]
    return loans_df(spark, loans), partners_df(spark, partners), mpi_df(spark, mpi)


def one(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 1, rows
    return rows[0]


def test_row_count(tables):
    assert tables[0].count() == 3393


def test_poorest_region_and_its_funding(tables):
    loans, _, mpi = tables
    assert one(poverty.poorest_region(mpi)) == ("Chad", "Lac", "Sub-Saharan Africa", 0.744)
    assert one(poverty.poorest_country_funding(loans, mpi)) == ("Chad", 79, 100525, 27025, 73500)


def test_lender_recommendations(tables):
    loans, partners, mpi = tables
    assert one(rankings.country_top_sector(loans, "Chad")) == ("Chad", "Food", 78)
    recs = dict((r.scope, r.lender_name) for r in matching.recommend_lenders(partners, loans, mpi).collect())
    assert recs == {"local": "Turame Community Finance", "global": "Babban Gona Farmers Organization"}
    assert one(matching.most_likely_lender(partners, loans, mpi)) == ("Turame Community Finance", "Food", 2228)
    assert one(matching.most_likely_lender(partners, loans, mpi, include_global=True)) == (
        "Babban Gona Farmers Organization", "Food", 5000)
    assert one(matching.most_likely_lender(partners, loans, mpi, country="Chad", theme="Food")) == (
        "Turame Community Finance", "Food", 2228)


def test_sector_questions(tables):
    loans, partners, _ = tables
    assert one(rankings.top_sector(loans)) == ("Agriculture", 3289)
    assert one(matching.sector_specialist_count(partners, loans)) == ("Agriculture", 8)
    sector, mean = one(rankings.lowest_rated_sector(loans))
    assert sector == "Education" and mean == pytest.approx(24.5 / 12)


def test_closest_to_funded(tables):
    loans = tables[0]
    assert one(funding.min_amount_needed(loans)) == (25,)
    assert one(funding.closest_to_funded(loans)) == (1952112, "Gloria", 600, 575, 25, 50.0, "Philippines", "Food")


def test_best_rated_countries(tables):
    loans = tables[0]
    assert [r.country for r in rankings.top_rated_countries(loans).collect()] == ["Peru", "Georgia", "Samoa"]
    assert one(rankings.top_rated_country_loans(loans)) == ("Georgia", 2)
    assert one(rankings.top_rated_country_loans(loans, pick="most")) == ("Samoa", 4)


def test_report_states_every_answer(spark, tables):
    loans, partners, mpi = tables
    answers = dict(tuple(r) for r in report.nine_question_report(spark, loans, partners, mpi).collect())
    expected = {
        1: ["Chad", "Lac", "Sub-Saharan Africa", "0.744"],
        2: ["79", "100525", "73500"],
        3: ["Turame Community Finance", "Babban Gona Farmers Organization"],
        4: ["Turame Community Finance", "2228"],
        5: ["Agriculture"],
        6: ["Agriculture", "8"],
        7: ["1952112", "Gloria", "600", "575", "25", "50.0", "Philippines", "Food"],
        8: ["Education", "2.04"],
        9: ["Georgia", "2"],
    }
    for question, values in expected.items():
        for value in values:
            assert value in answers[question], (question, value, answers[question])
    assert answers[3].index("Turame") < answers[3].index("Babban")
