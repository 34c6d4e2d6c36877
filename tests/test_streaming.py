"""Streaming ingest and running totals: restart without loss or duplicates."""

import datetime as dt
import tempfile

from lendscope.plans.funding import with_amount_needed
from lendscope.sources import exports
from lendscope.sources.versioned import read_latest
from lendscope.streaming import exports as S

# Made-up export files for the test; names and amounts are invented.
HEADER = ("loan_id,borrower_name,profile_popularity,loan_amount,funded_amount,amount_needed,lars_ratio,"
          "posted_date,planned_expiration_date,borrower_rating,country,business_sector,business_activity")


def _file(spark, name, arrived, lines):
    rows = [(name, arrived, i + 1, line) for i, line in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, S.EXPORT_LINE_SCHEMA)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_ingest_restarts_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, quarantine, ckpt = f"{root}/landing", f"{root}/loans", f"{root}/q", f"{root}/ckpt"
    first = _file(spark, "exports/loans/2016-01-01/loans-1.csv", dt.datetime(2016, 1, 2, 3, 0), [
        "1,Ann,3,500,100,999,0.5,2016-01-01,2016-02-01,4.0,Peru,Food,Bakery",
        "1,Ann,3,500,100,999,0.5,2016-01-01,2016-02-01,4.0,Peru,Food,Bakery",
        "2,Bo,1,abc,100,0,0.5,2016-01-01,2016-02-01,4.0,Peru,Food,Bakery",
        "",
    ])
    # Arrives weeks after the date in its name.
    late = _file(spark, "exports/loans/2016-01-03/loans-2.csv", dt.datetime(2016, 2, 20, 1, 0), [
        "3,Cy,0,300,300,0,0.1,2016-01-03,2016-02-03,2.5,Chile,Retail,Shop",
    ])

    def run():
        S.start_loan_ingest(spark, landing, table, quarantine, ckpt, available_now=True).awaitTermination()
        S.start_country_totals(spark, table, f"{root}/totals", f"{root}/ckpt-totals", available_now=True).awaitTermination()
        S.start_daily_sector_arrivals(spark, table, f"{root}/daily", f"{root}/ckpt-daily", available_now=True).awaitTermination()

    _land(first, landing)
    run()
    _land(late, landing)
    run()
    # Lands last, though it arrived a year before the others.
    oldest = _file(spark, "exports/loans/2015-01-03/loans-3.csv", dt.datetime(2015, 1, 4, 1, 0), [
        "4,Di,0,200,50,150,0.1,2015-01-03,2015-02-03,2.5,Chile,Retail,Shop",
    ])
    _land(oldest, landing)
    run()
    run()

    ingested = sorted((r.loan_id, r.amount_needed) for r in spark.read.parquet(table).collect())
    assert ingested == [(1, 400), (1, 400), (3, 0), (4, 150)]
    assert [(r.file_name[-11:], r.line_no) for r in spark.read.parquet(quarantine).collect()] == [("loans-1.csv", 4)]
    batch = with_amount_needed(exports.read_loan_files(first.unionByName(late).unionByName(oldest)))
    assert ingested == sorted((r.loan_id, r.amount_needed) for r in batch.collect())
    totals = {r.country: tuple(r)[1:] for r in read_latest(spark, f"{root}/totals").collect()}
    assert totals == {"Peru": (2, 1000, 200, 800), "Chile": (2, 500, 350, 150)}
    daily = {(r.arrival_day.isoformat(), r.business_sector): r.loan_count
             for r in read_latest(spark, f"{root}/daily").collect()}
    assert daily == {("2016-01-02", "Food"): 2, ("2016-02-20", "Retail"): 1, ("2015-01-04", "Retail"): 1}


def test_lines_without_a_header_reach_the_quarantine(spark, tmp_path):
    named = lambda n, lines, first: spark.createDataFrame(
        [(f"exports/loans/2016-01-0{n}/loans-{n}.csv", dt.datetime(2016, 1, n), first + i, line) for i, line in enumerate(lines)], S.EXPORT_LINE_SCHEMA)
    row = "1,Ann,3,500,100,999,0.5,2016-01-01,2016-02-01,4.0,Peru,Food,Bakery"
    paths = [f"{tmp_path}/{name}" for name in ("landing", "table", "quarantine", "checkpoint")]
    for files in (named(1, [row, "", row], 2), named(2, [HEADER, row], 1), named(3, [HEADER, row], 1)):
        _land(files, paths[0])
        S.start_loan_ingest(spark, *paths, available_now=True, header_wait="1 second").awaitTermination()
    assert sorted(r.file_name[-5] for r in spark.read.parquet(paths[1]).collect()) == ["2", "3"]
    late = sorted((r.file_name[-5], r.line_no, r.reason) for r in spark.read.parquet(paths[2]).collect())
    assert late == [("1", 2, "rejected file: no header line"), ("1", 4, "rejected file: no header line")]


def test_partner_files_stream_like_the_batch_reader(spark):
    root = tempfile.mkdtemp(prefix="stream-partners-")
    header = "partner_id,lender_name,loan_theme_type,country,region,number_of_loans,loaned_amount_for_theme_region_combo"
    rows = [(f"exports/partners/2016-0{m}-01/partners-{m}.csv", dt.datetime(2016, m, 2), i + 1, line)
            for m, lines in ((1, [header, "1,Fund A,Food,Peru,North,3,100", "x,Fund B,Food,Peru,North,1,1"]),
                             (2, [header.replace(",region", ""), "2,Fund C,Food,Peru,4,5"]))
            for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, S.EXPORT_LINE_SCHEMA)
    lines.coalesce(1).write.parquet(f"{root}/landing")
    S.start_export_ingest(spark, exports.PARTNERS, f"{root}/landing", f"{root}/partners",
                                       f"{root}/q", f"{root}/ckpt", available_now=True).awaitTermination()
    got = sorted(tuple(r)[:8] for r in spark.read.parquet(f"{root}/partners").collect())
    assert got == sorted(tuple(r) for r in exports.read_partner_files(lines).collect())
    assert got == [(1, "Fund A", None, "Food", "Peru", "North", 3, 100)]
    assert spark.read.parquet(f"{root}/q").count() == 2
