"""Export readers against a brute-force Python reading of the same lines."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lendscope.sources import exports
from lendscope.sources.tables import read_export_lines
from lendscope.streaming.exports import parse_with_headers, with_headers

from plain_csv import read_kind


def _rows(base):
    con = duckdb.connect()
    try:
        return con.sql(
            f"SELECT file_name, arrived_at, line_no, line FROM read_parquet('{base}/export_lines.parquet')"
        ).fetchall()
    finally:
        con.close()


def _bag(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "kind,reader",
    [("loans", exports.read_loan_files), ("partners", exports.read_partner_files), ("mpi", exports.read_poverty_file)],
)
def test_readers_match_brute_force(spark, request, folder, kind, reader):
    base = request.getfixturevalue(folder)
    expected, malformed, _ = read_kind(_rows(base), kind)
    got = reader(read_export_lines(spark, base)).collect()
    assert _bag(tuple(r) for r in got) == _bag(expected)
    parsed = exports.parse_export_files(read_export_lines(spark, base), {
        "loans": exports.LOANS, "partners": exports.PARTNERS, "mpi": exports.POVERTY}[kind])
    quarantined = {(r.file_name, r.line_no) for r in exports.quarantine(parsed).collect()}
    assert quarantined == set(malformed)


def test_file_validation_matches_brute_force(spark, sf001):
    rows = _rows(sf001)
    got = {r.file_name: r for r in exports.export_file_validation(read_export_lines(spark, sf001)).collect()}
    for kind in ("loans", "partners", "mpi"):
        _, _, stats = read_kind(rows, kind)
        for file_name, (rejected, counts) in stats.items():
            row = got[file_name]
            assert row.kind == kind
            assert row.rejected == rejected
            assert (row.valid_lines, row.malformed_lines, row.blank_lines) == (
                counts["valid"], counts["malformed"], counts["blank"])
            named = dt.date.fromisoformat(file_name.split("/")[2])
            assert row.delay_days == (row.arrived_at.date() - named).days


def _lines(spark, files):
    """Rows of export_lines for hand-written files: {name: [line, ...]}."""
    stamp = dt.datetime(2016, 5, 2, 3, 4, 5)
    data = [(name, stamp, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, arrived_at timestamp, line_no long, line string")


# Made-up export files for the test; names and amounts are invented.
HEADER = ("loan_id,borrower_name,profile_popularity,loan_amount,funded_amount,amount_needed,lars_ratio,"
          "posted_date,planned_expiration_date,borrower_rating,country,business_sector,business_activity")
REORDERED = ("business_activity,currency,country,business_sector,borrower_rating,planned_expiration_date,"
             "posted_date,lars_ratio,amount_needed,funded_amount,loan_amount,profile_popularity,"
             "borrower_name,loan_id")


def test_binding_by_header_name_and_line_rules(spark):
    files = {
        "exports/loans/2016-05-01/loans-1.csv": [
            HEADER,
            '7,"Ana, Bea and ""Cy""",3,500,100,400,0.5,2016-01-01,2016-02-01,4.5,Peru,Food,Bakery',
            "8,Dee,,500,,,,,,,Peru,,",
            "",
            "9,Eve,1,\"1,250\",100,400,0.5,2016-01-01,2016-02-01,4.5,Peru,Food,Bakery",
            "10,Fay,1,500,100,400,NaN,2016-01-01,2016-02-01,abc,Peru,Food,Bakery",
            "11,Gus,1,500,100",
            "12,Hal,1,99999999999,100,400,0.5,2016-01-01,2016-02-01,4.5,Peru,Food,Bakery",
        ],
        "exports/loans/2016-05-02/loans-2.csv": [
            REORDERED,
            "Bakery,PEN,Chile,Food,3.0,2016-03-01,2016-02-01,0.25,50,450,500,7,Ivo,13",
        ],
        "exports/loans/2016-05-03/loans-3.csv": [
            HEADER.replace(",lars_ratio", ""),
            "14,Jo,1,500,100,400,2016-01-01,2016-02-01,4.5,Peru,Food,Bakery",
        ],
    }
    lines = _lines(spark, files)
    got = {r.loan_id: r for r in exports.read_loan_files(lines).collect()}
    assert sorted(got) == [7, 8, 13]
    assert got[7].borrower_name == 'Ana, Bea and "Cy"'
    assert got[8].funded_amount is None and got[8].business_sector is None
    assert (got[13].country, got[13].loan_amount, got[13].funded_amount, got[13].lars_ratio) == ("Chile", 500, 450, 0.25)
    reasons = {
        r.line_no if r.file_name.endswith("-1.csv") else r.file_name: r.reason
        for r in exports.quarantine(exports.parse_export_files(lines, exports.LOANS)).collect()
    }
    assert reasons[5] == "not a valid int in loan_amount"
    assert reasons[6] == "not a valid double in borrower_rating"
    assert reasons[7] == "expected 13 fields, found 5"
    assert reasons[8] == "not a valid int in loan_amount"
    assert reasons["exports/loans/2016-05-03/loans-3.csv"] == "rejected file: missing column lars_ratio"
    assert 4 not in reasons


def test_partner_sector_is_optional_and_nan_is_kept(spark):
    files = {
        "exports/partners/2016-05-01/partners-1.csv": [
            "partner_id,lender_name,loan_theme_type,country,region,number_of_loans,"
            "loaned_amount_for_theme_region_combo",
            "5,Fund A ,Food,Peru,North,3,",
        ],
        "exports/mpi/2016-05-01/mpi-1.csv": ["MPI,country,region,world_region", "NaN,Peru,  ,Andes", "0.5,Peru,South"],
    }
    lines = _lines(spark, files)
    partner = exports.read_partner_files(lines).collect()
    assert [tuple(r) for r in partner] == [(5, "Fund A ", None, "Food", "Peru", "North", 3, None)]
    regions = exports.read_poverty_file(lines).collect()
    assert len(regions) == 1 and regions[0].region == "  " and math.isnan(regions[0].MPI)


def test_stream_binding_equals_batch_binding(spark, tiny):
    lines = read_export_lines(spark, tiny)
    batch = exports.parse_export_files(lines, exports.LOANS)
    loans = lines.where(exports.of_kind(F.col("file_name"), exports.LOANS))
    joined = parse_with_headers(with_headers(loans), exports.LOANS)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, joined.collect()))
