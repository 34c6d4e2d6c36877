"""Loans over time, deliveries and name clean-up on small tables made up for the tests."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lendscope.plans import calendar, deliveries, history, labels, lenders
from lendscope.schemas import LOAN_SCHEMA, PARTNER_SCHEMA

from rows import loan, loans_df, mpi_df, partners_df

SNAPSHOT = "loan_id long, snapshot_at timestamp, funded_amount int"
START = date(2016, 2, 25)


def at(day, hour=0):
    return datetime(2016, 2, 25, hour, tzinfo=timezone.utc) + timedelta(days=day)


def request(loan_id, country, amount, posted, expires):
    row = list(loan(loan_id, country=country, loan_amount=amount, posted=posted))
    row[LOAN_SCHEMA.names.index("planned_expiration_date")] = expires
    return tuple(row)


def test_backlog_equals_a_loop_over_all_days(spark):
    draw = random.Random(1)
    text = lambda day: (START + timedelta(days=day)).strftime(draw.choice(["%Y-%m-%d", "%m/%d/%Y", " %Y-%m-%d 23:59:59 "]))
    requests, loans = set(), []
    for _ in range(120):
        begin = draw.randrange(20)
        one = (draw.randrange(40), draw.choice(["Peru", "Chad", None]), draw.choice([100, 250, None]), begin, begin + draw.randrange(-2, 15))
        requests.add(one)
        loans += [request(*one[:3], text(one[3]), text(one[4]))] * draw.choice([1, 1, 2])
    loans += [request(1, "Peru", 100, "soon", text(3)), request(1, "Peru", 100, text(3), None)]
    snapshots = [(draw.randrange(30), at(draw.randrange(-3, 25), draw.choice([0, 9, 23])), draw.choice([None, 0, 50, 100, 300])) for _ in range(150)]
    snapshots += [(0, at(5, 9), 20), (0, at(5, 9), 90)]  # equally late: the greater one counts

    want = defaultdict(lambda: [0, 0, 0])
    for loan_id, country, amount, begin, end in requests:
        for day in range(begin, end + 1) if country and amount else []:
            known = [(when, funded) for owner, when, funded in snapshots if owner == loan_id and funded is not None and when < at(day + 1)]
            lacking = amount - (max(known)[1] if known else 0)
            if lacking > 0:
                row = want[country, START + timedelta(days=day)]
                row[0], row[1], row[2] = row[0] + 1, row[1] + amount, row[2] + lacking
    found = history.funding_backlog_by_day(loans_df(spark, loans), spark.createDataFrame(snapshots, SNAPSHOT))
    assert {(r.country, r.day): [r.open_requests, r.requested_amount, r.pending_amount] for r in found.collect()} == want


def test_backlog_moves_requests_and_snapshots_once(spark):
    loans, snapshots = loans_df(spark, [loan(1)]), spark.createDataFrame([(1, at(0), 50)], SNAPSHOT)
    plan = history.funding_backlog_by_day(loans, snapshots)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]
    moved = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert [re.sub(r"#\d+L?", "", keys) for keys in moved] == ["country", "country, _groupingexpression", "loan_id", "loan_id"]


def test_history_keeps_order_falls_and_unknown_amounts(spark):
    loaded = [(1, at(0), 50), (1, at(2), 40), (1, at(2), None), (2, at(1), 10)]
    exported = [(1, at(2), 40), (1, at(3), 40), (3, at(1), None), (None, at(1), 5)]
    want = [(1, 1, 50, None), (1, 2, None, None), (1, 3, 40, None), (1, 4, 40, 0), (2, 1, 10, None), (3, 1, None, None)]
    for copies in (1, 3):
        snapshots = spark.createDataFrame(loaded[::-1] * copies, SNAPSHOT)
        exports = spark.createDataFrame(exported * copies, SNAPSHOT).withColumnRenamed("snapshot_at", "arrived_at")
        rows = history.loan_snapshot_history(snapshots, exports).orderBy("loan_id", "position").collect()
        assert [(r.loan_id, r.position, r.funded_amount, r.change) for r in rows] == want
    falling = history.loan_snapshot_history(spark.createDataFrame([(1, at(0), 50), (1, at(1), 30)], SNAPSHOT), exports.limit(0))
    assert [r.change for r in falling.orderBy("position").collect()] == [None, -20]


def test_time_to_full_funding_by_hand(spark):
    day = START.isoformat()
    loans = [loan(i, sector="Food", loan_amount=100, posted=day) for i in range(1, 6)] + [loan(1, sector="Food", loan_amount=100, posted=day)]
    seen = [(1, at(2), 100), (1, at(1), 60), (2, at(1), 20), (3, at(4), 130), (3, at(5), 10), (4, at(9), None), (1, at(-1), 100)]
    rows = history.time_to_full_funding(loans_df(spark, loans), spark.createDataFrame(seen * 2, SNAPSHOT)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.funded) for r in rows] == [(2, 3, 1), (4, 2, 1)]
    assert [r.open_share for r in rows] == [pytest.approx(2 / 3), pytest.approx(1 / 3)]


def test_median_days_of_even_odd_and_negative_counts(spark):
    rows = [request(i, "Peru", 1, "2016-03-01", f"2016-03-{d:02}") for i, d in enumerate((11, 21, 22))]
    rows += [request(9, "Peru", 1, "04/02/2016", "2016-04-01"), request(9, "Peru", 1, "2016-04-02 10:00:00", "2016-04-06"), request(9, "Peru", 1, "2016-04-02", "")]
    loans = loans_df(spark, rows).withColumn("business_sector", F.lit("Food"))
    found = calendar.sector_funding_speed(loans).orderBy("month").collect()
    assert [(r.loan_count, r.median_days) for r in found] == [(3, 20.0), (2, 1.5)]


def test_a_peak_is_unusual_and_a_busy_weekday_is_not(spark):
    rows = []
    for day in range(70):
        posted = (START + timedelta(days=day)).isoformat()
        count = 40 if day % 7 == 0 else 2  # one busy weekday
        count = {24: 30, 35: 0, 36: 0}.get(day, count)
        rows += [loan(1000 * day + i, country="Peru", posted=posted) for i in range(count)] * (1 + day % 2)
    found = calendar.unusual_posting_days(loans_df(spark, rows)).orderBy("day").collect()
    assert [((r.day - START).days, r.loan_count, r.expected, r.spread) for r in found] == [(24, 30, 2.0, 1.0), (35, 0, 40.0, 1.0)]


def test_all_states_of_a_delivery(spark):
    numbers = lambda name, *ranges: [(name, n) for low, high in ranges for n in range(low, high)]
    few = numbers("whole", (1, 4)) + numbers("cut", (1, 3)) + numbers("hole", (1, 2), (3, 6)) + numbers("long", (1, 6)) + numbers("new", (1, 2)) + numbers("open", (2, 4))
    lines = spark.createDataFrame(few, "file_name string, line_no long")
    for name, gap in (("large", 100_001), ("gap", 65_537), ("no first block", 1), ("no middle block", 40_000)):
        all_lines = spark.range(1, 100_001).select(F.lit(name).alias("file_name"), F.col("id").alias("line_no"))
        absent = F.col("line_no").between(gap, 70_000 if name == "no middle block" else 32_768 if gap == 1 else gap)
        lines = lines.union(all_lines.where(~absent))
    listed = [("whole", 3), ("cut", 3), ("hole", 5), ("long", 4), ("open", None), ("lost", 7), ("lost too", None), ("empty", 0)]
    listed += [(name, 100_000) for name in ("large", "gap", "no first block", "no middle block")]
    rows = deliveries.export_delivery_audit(lines, spark.createDataFrame(listed, "file_name string, line_count long")).collect()
    assert {r.file_name: (r.expected_lines, r.received_lines, r.first_missing_line, r.status) for r in rows} == {
        "whole": (3, 3, None, "complete"),
        "cut": (3, 2, 3, "short"),
        "hole": (5, 4, 2, "short"),
        "long": (4, 5, None, "long"),
        "new": (None, 1, None, "unlisted"),
        "open": (None, 2, None, "unstated"),
        "lost": (7, 0, 1, "missing"),
        "lost too": (None, 0, None, "missing"),
        "empty": (0, 0, None, "missing"),
        "large": (100_000, 100_000, None, "complete"),
        "gap": (100_000, 99_999, 65_537, "short"),
        "no first block": (100_000, 67_232, 1, "short"),
        "no middle block": (100_000, 69_999, 40_000, "short"),
    }


def test_clean_labels_keep_rows_and_stay_clean(spark, tmp_path):
    names = ["Peru", "Peru", "PERU", " peru_", "Côte", "Cote", "South_Vale", "South Vale", None, "", " _ "]
    tables = {
        "loan_requests": loans_df(spark, [loan(i, country=c, sector=s) for i, (c, s) in enumerate(zip(names, names[::-1]))]),
        "partner_themes": partners_df(spark, [(1, "L", "food", "Peru", 3), (2, "M", "Food", "south vale", 4)]),
        "poverty_regions": mpi_df(spark, [("PERU", "r", "w", 0.5), ("PERU", None, "w", float("nan"))]),
    }
    before = {name: table.collect() for name, table in tables.items()}
    labels.label_cleanup_job(tables, f"{tmp_path}/once")
    read = lambda folder, name: spark.read.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    spellings = {(r.kind, r.spelling): (r.row_count, r.preferred) for r in read("once", "spellings").collect()}
    assert spellings["country", "PERU"] == (3, "PERU") and spellings["country", "Peru"] == (3, "PERU") and spellings["country", " peru_"] == (1, "PERU")
    assert spellings["country", "South_Vale"] == (1, "South Vale") and spellings["country", "Cote"] == (1, "Cote")
    assert spellings["sector", "food"] == (1, "Food")
    assert not {s for _, s in spellings} & {None, "", " _ "}
    assert all(spellings[kind, preferred][1] == preferred for (kind, _), (_, preferred) in spellings.items())

    cleaned = {name: read("once", name) for name in tables}
    for name, table in cleaned.items():
        assert table.schema.names == tables[name].schema.names and table.count() == len(before[name])
    loans = {r.loan_id: (r.country, r.business_sector) for r in cleaned["loan_requests"].collect()}
    assert [loans[i][0] for i in range(11)] == ["PERU"] * 4 + ["Côte", "Cote", "South Vale", "South Vale", None, "", " _ "]
    labels.label_cleanup_job(cleaned, f"{tmp_path}/twice")
    for name in tables:
        assert sorted(map(str, read("twice", name).collect())) == sorted(map(str, cleaned[name].collect()))


def test_poverty_reach_by_hand(spark):
    row = lambda partner, name, country, region, loans: (partner, name, None, None, country, region, loans, None)
    partners = [row(1, "A ", "Peru", "hill", 10), row(1, "A", "Peru", "coast", 30), row(1, "A", "Peru", None, 5), row(2, "B", "Chad", "x", 7), row(3, "C", "Peru", "hill", None)]
    mpi = mpi_df(spark, [("Peru", "hill", "w", 0.4), ("Peru", "hill", "w", 0.6), ("Peru", "coast", "w", 0.2), ("Chad", "x", "w", float("nan")), ("Peru", None, "w", 0.9)])
    rows = lenders.partner_poverty_reach(spark.createDataFrame(partners, PARTNER_SCHEMA), mpi.union(mpi)).orderBy("partner_id").collect()
    assert [(r.lender_name, r.total_loans, r.rated_loans, r.mean_mpi) for r in rows] == [("A", 45, 40, pytest.approx(0.3)), ("B", 7, 0, None), ("C", 0, 0, None)]
