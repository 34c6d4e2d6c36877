"""Open loans and partners with limited room, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from lendscope.plans.assignment import open_loan_assignment

from rows import loan, loans_df, partners_df


def _most(loans, partners, limits):
    """The largest number of loans with a partner, by moving earlier loans on to make room."""
    holds = {p: [] for p in limits}

    def place(one, tried):
        for p in partners.get(one[1:], ()):
            if p not in tried:
                tried.add(p)
                if len(holds[p]) < limits[p]:
                    return holds[p].append(one) or True
                for other in holds[p]:
                    if place(other, tried):
                        holds[p].remove(other)
                        return holds[p].append(one) or True
        return False

    return sum(place(one, set()) for one in loans)


def _check(spark, loans, themes):
    """The assignment of ``loans`` (id, country, sector) to partners with ``themes`` (id, country, sector, loans made)."""
    rows = [loan(i, country=c, sector=s, needed=5) for i, c, s in loans]
    table = partners_df(spark, [(p, "L", s, c, n) for p, c, s, n in themes])
    got = open_loan_assignment(loans_df(spark, rows), table).collect()
    assert sorted((r.loan_id, r.country, r.business_sector) for r in got) == sorted(loans)
    made, fitting = Counter(), {}
    for p, c, s, n in themes:
        made[p] += n or 0
        fitting.setdefault((c, s), set()).add(p)
    limits = {p: max(0, n // 100) for p, n in made.items()}
    given = Counter(r.partner_id for r in got)
    for r in got:
        mine = fitting.get((r.country, r.business_sector), set())
        assert r.partner_id in mine or r.partner_id is None and all(given[p] >= limits[p] for p in mine)
    del given[None]
    assert all(n <= limits[p] for p, n in given.items())
    assert given.total() >= 0.95 * _most(loans, fitting, limits)
    return given.total()


@pytest.mark.parametrize("seed", [1, 2])
def test_close_to_the_most_that_limits_allow(spark, seed):
    draw = random.Random(seed)
    place = lambda: (draw.choice(["Peru", "Chad", "Mali"]), draw.choice(["Food", "Arts", "Retail", "Housing"]))
    loans = [(i, *place()) for i in range(300)]
    themes = [(p, *place(), draw.choice([None, 90, 700, 2500])) for p in range(25) for _ in range(draw.randrange(1, 4))]
    assert _check(spark, loans, themes + themes[:5])


def test_partners_that_fit_little_else_come_first(spark):
    """Taking any partner with room would leave half of the loans over."""
    loans = [(i, "Peru", "Food") for i in range(40)] + [(i, "Chad", "Food") for i in range(40, 80)]
    themes = [(1, "Peru", "Food", 2000), (1, "Chad", "Food", 2000), (2, "Peru", "Food", 4000)]
    assert _check(spark, loans, themes) >= 76


def test_loans_without_need_place_or_partner(spark):
    rows = [
        loan(1, country="Peru", sector="Food", needed=5), loan(1, country="Peru", sector="Food", needed=0),
        loan(2, country="Peru", sector="Food", needed=7), loan(2, country="Mali", sector="Food", needed=3),
        loan(3, country=None, sector="Food", needed=7), loan(4, country="Peru", sector="Food", needed=None),
        loan(5, country="Peru", sector="Food", needed=2), loan(5, country="Peru", sector="Food", needed=2),
    ]
    partners = partners_df(spark, [(1, "L", "Food", "Peru", 500), (2, "M", "Food", "Mali", 99), (3, "N", "Food", "Mali", -500), (None, "O", "Food", "Mali", 500)])
    got = {(r.loan_id, r.country, r.partner_id) for r in open_loan_assignment(loans_df(spark, rows), partners).collect()}
    assert got == {(2, "Mali", None), (5, "Peru", 1)}
    assert open_loan_assignment(loans_df(spark, []), partners).isEmpty()


def test_places_are_not_sent_to_every_task(spark):
    """There is one for each assigned loan, however small the table of ranges is that they come from."""
    loans = loans_df(spark, [loan(i, country="Peru", sector="Food", needed=5) for i in range(9)])
    got = open_loan_assignment(loans, partners_df(spark, [(1, "L", "Food", "Peru", 500)]))
    assert re.search(r"\w+Join", got._jdf.queryExecution().executedPlan().toString())[0] == "SortMergeJoin"
