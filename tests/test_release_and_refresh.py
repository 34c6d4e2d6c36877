"""Publishing loans, repeat borrowers and refreshing the tables, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lendscope.plans import ingest, release
from lendscope.schemas import LOAN_COLUMNS

from rows import loan, loans_df, mpi_df, partners_df


def test_every_released_row_looks_like_those_of_enough_loans(spark):
    draw = random.Random(3)
    rows = [
        loan(draw.choice([None, *range(60)]), country=draw.choice(["Peru"] * 20 + [None] * 8 + ["Chad", "Mali"]), sector=draw.choice(["Food"] * 9 + ["Arts", None]),
             activity=draw.choice(["Bakery"] * 5 + ["Cafe", None]), posted=draw.choice(["2016-02-01", "02/09/2016", "2016-05-05", "soon", None]), loan_amount=n)
        for n in range(200)
    ]
    month = {"2016-02-01": (2016, 2), "02/09/2016": (2016, 2), "2016-05-05": (2016, 5)}
    views = {
        1: lambda r: (r[10], r[11], r[12], month.get(r[7])),
        2: lambda r: (r[10], r[11], None, (month.get(r[7]) or (None,))[0]),
        3: lambda r: (r[10], None, None, (month.get(r[7]) or (None,))[0]),
    }
    want, left = {}, rows
    for level, view in views.items():
        ids = defaultdict(set)
        for r in left:
            ids[view(r)].update({r[0]} - {None})
        want |= {r[3]: (level, view(r)[:3]) for r in left if len(ids[view(r)]) >= 10}
        left = [r for r in left if len(ids[view(r)]) < 10]
    got = release.public_loan_release(loans_df(spark, rows)).collect()
    assert {r.loan_amount: (r.level, (r.country, r.business_sector, r.business_activity)) for r in got} == want
    assert len(got) == len(want) and {level for level, _ in want.values()} == {1, 2, 3} and left
    assert release.public_loan_release(loans_df(spark, rows[:9])).isEmpty()


def test_copies_and_missing_ids_are_not_further_loans(spark):
    group = dict(country="Peru", sector="Food", posted="2016-02-01")
    bakeries = [loan(i, activity="Bakery", **group) for i in range(9)] * 3 + [loan(None, activity="Bakery", **group)]
    cafe = [loan(None, activity="Cafe", **group)]
    release_levels = lambda rows: Counter(r.level for r in release.public_loan_release(loans_df(spark, rows)).collect())
    assert not release_levels(bakeries + cafe + [loan(8, activity="Cafe", **group)])
    assert release_levels(bakeries + cafe + [loan(9, activity="Cafe", **group)]) == {2: 30}
    assert release_levels(bakeries + cafe + [loan(9, activity="Bakery", **group)]) == {1: 29}


def test_loans_are_joined_once_to_the_levels_of_their_traits(spark):
    plan = release.public_loan_release(loans_df(spark, [loan(1)]))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]
    assert re.search(r"WindowGroupLimit .*Partial", plan)  # large groups are cut to k loans before they are moved


def _one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _lines(spark, files):
    start = datetime(2016, 3, 1, tzinfo=timezone.utc)
    rows = [(name, start + timedelta(days=day), n, line) for name, day, lines in files for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no long, line string")


def test_refreshing_twice_changes_nothing(spark, tmp_path):
    header = ",".join(LOAN_COLUMNS)
    request = lambda loan_id, funded: f"{loan_id},Ana,1,100,{funded},{100 - funded},0.5,2016-01-01,2016-02-01,3.0,Peru,Food,Bakery"
    partner = "partner_id,lender_name,sector,loan_theme_type,country,region,number_of_loans,loaned_amount_for_theme_region_combo"
    files = [
        ("exports/loans/2016-03-01/a.csv", 0, [header, request(1, 10), request(2, 20), request("", 5), request("x", 5)]),
        ("exports/loans/2016-03-02/b.csv", 1, [header, request(1, 60), request(1, 50)]),
        ("exports/loans/2016-03-03/c.csv", 2, ["loan_id,country", "1,Peru"]),
        ("exports/partners/2016-03-01/p.csv", 0, [partner, "7,Hill Fund,,Food,Peru,North,3,300", "7,Hill Fund,,Food,Peru,North,3,300", ",X,,Food,Peru,North,3,300"]),
        ("exports/mpi/2016-03-01/m.csv", 0, ["country,region,world_region,MPI", "Peru,Old,Andes,0.9"]),
        ("exports/mpi/2016-03-02/m.csv", 1, ["country,region,world_region,MPI", "Peru,North,Andes,0.2", "Peru,South,Andes,0.3", ",South,Andes,0.3"]),
    ]
    lines = _lines(spark, files)
    tables = {
        "loan_requests": loans_df(spark, [loan(1, country="Peru"), loan(1, country="Chad"), loan(3, country="Chad"), loan(None), loan(None)]),
        "partner_themes": partners_df(spark, [(5, "Old Fund", "Food", "Peru", 2)]),
        "poverty_regions": mpi_df(spark, [("Chad", "r", "w", 0.5)]),
    }
    ingest.table_refresh_job(spark, tables, lines, f"{tmp_path}/once")
    read = lambda run, name: spark.read.parquet(f"{tmp_path}/{run}/{name}.parquet")
    changes = {r.table_name: tuple(r)[1:] for r in read("once", "changes").collect()}
    assert changes == {"loan_requests": (5, 2, 2, 5), "partner_themes": (1, 0, 2, 3), "poverty_regions": (1, 1, 2, 2)}
    loans = read("once", "loan_requests")
    assert Counter((r.loan_id, r.funded_amount) for r in loans.collect()) == {(1, 50): 1, (2, 20): 1, (3, None): 1, (None, None): 2}
    quarantined = {(r.file_name[-5:], r.line_no) for r in read("once", "quarantine").collect()}
    assert ("a.csv", 5) in quarantined and ("c.csv", 2) in quarantined
    answers = {r.question: r.answer for r in read("once", "answers").collect()}
    assert len(answers) == 9 and "South" in answers[1]

    refreshed = {name: read("once", name) for name in tables}
    ingest.table_refresh_job(spark, refreshed, lines, f"{tmp_path}/twice", read("once", "loaded_files"))
    for name in tables:
        assert Counter(map(str, read("twice", name).collect())) == Counter(map(str, refreshed[name].collect()))

    nothing = lines.where(F.lit(False))
    ingest.table_refresh_job(spark, tables, nothing, f"{tmp_path}/idle")
    assert {tuple(r)[1:] for r in read("idle", "changes").collect()} == {(5, 0, 0, 5), (1, 0, 0, 1)}
