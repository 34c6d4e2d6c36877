"""Batch jobs: Parquet output, overwrite, versioned upserts and CSV binding by name."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendscope.plans import ingest
from lendscope.plans.funding import with_amount_needed
from lendscope.schemas import LOAN_COLUMNS
from lendscope.sources import csv_files, exports
from lendscope.sources.tables import read_export_lines, table_path
from lendscope.sources.versioned import committed_versions, next_version, read_latest, write_new_version


def _bag(df):
    return sorted(map(tuple, df.select(*df.columns).collect()), key=repr)


def test_funding_gap_job_writes_recomputed_loans_and_replaces_output(spark, tiny):
    out = tempfile.mkdtemp(prefix="gap-")
    source = table_path(tiny, "export_lines")
    ingest.funding_gap_job(spark, source, f"{out}/loans")
    ingest.funding_gap_job(spark, source, f"{out}/loans")
    written = spark.read.parquet(f"{out}/loans")
    expected = with_amount_needed(exports.read_loan_files(read_export_lines(spark, tiny)))
    assert written.columns == LOAN_COLUMNS
    assert _bag(written) == _bag(expected)
    quarantined = spark.read.parquet(f"{out}/loans_quarantine")
    assert quarantined.columns == ["file_name", "line_no", "reason"]
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_upsert_keeps_latest_snapshot_and_is_idempotent(spark, tiny):
    table = tempfile.mkdtemp(prefix="upsert-") + "/loans"
    exports_path = table_path(tiny, "export_lines")
    first = ingest.loan_snapshot_upsert_job(spark, table, exports_path, initial=table_path(tiny, "loan_requests"))
    second = ingest.loan_snapshot_upsert_job(spark, table, exports_path)
    assert committed_versions(spark, table) == [1] and second == first
    one, two = spark.read.parquet(first), read_latest(spark, table)
    assert one.groupBy("loan_id").count().where("count > 1").count() == 0
    assert _bag(one) == _bag(two)
    updates = ingest.newest_export_rows(read_export_lines(spark, tiny))
    newest = updates.groupBy("loan_id").agg(F.max(F.struct("arrived_at", "file_name", "line_no", "funded_amount")).alias("n"))
    check = newest.join(two, "loan_id").where(~F.col("n.funded_amount").eqNullSafe(F.col("funded_amount")))
    assert check.count() == 0


def test_upsert_rules_on_small_rows(spark):
    from rows import loan, loans_df
    current = loans_df(spark, [loan(1, funded=5, loan_amount=10), loan(1, funded=8, loan_amount=10),
                               loan(1, funded=None, loan_amount=10), loan(2, funded=None, loan_amount=3)])
    cols = ", ".join(f"{c} {t}" for c, t in [(f.name, f.dataType.simpleString()) for f in current.schema.fields])
    updates = spark.createDataFrame(
        [(*loan(2, funded=1, loan_amount=3), "2016-01-02 00:00:00", "b", 1),
         (*loan(2, funded=0, loan_amount=3), "2016-01-02 00:00:00", "a", 9),
         (*loan(3, funded=2, loan_amount=3), "2016-01-01 00:00:00", "a", 1)],
        f"{cols}, arrived_at string, file_name string, line_no long",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    got = {r.loan_id: r.funded_amount for r in ingest.upsert_loan_snapshots(current, updates).collect()}
    assert got == {1: 8, 2: 1, 3: 2}


def test_merging_older_exports_keeps_the_newer_state(spark):
    from rows import loan, loans_df
    table = loans_df(spark, [loan(1, funded=0, loan_amount=10)])
    arrived = lambda funded, day: loans_df(spark, [loan(1, funded=funded, loan_amount=10)]).selectExpr(
        "*", f"timestamp '{day}' AS arrived_at", "'a' AS file_name", "2L AS line_no"
    )
    newer = ingest.upsert_loan_snapshots(table, arrived(7, "2016-03-01"))
    assert ingest.upsert_loan_snapshots(newer, arrived(3, "2016-01-01")).first().funded_amount == 7


def test_a_version_is_written_once(spark):
    table = tempfile.mkdtemp(prefix="versions-") + "/t"
    version = next_version(spark, table)
    write_new_version(spark, spark.range(3), table)
    with pytest.raises(FileExistsError):
        write_new_version(spark, spark.range(5), table, version)
    assert committed_versions(spark, table) == [1] and read_latest(spark, table).count() == 3


def test_reading_exports_quarantines_bad_lines(spark):
    # Made-up export lines for the test.
    lines = ["MPI,country,region,world_region", "0.5,Peru,Lima,Andes", "high,Peru,Cusco,Andes", "0.1,Peru", ""]
    rows = [("exports/mpi/2016-01-01/a.csv", i, line) for i, line in enumerate(lines, 1)]
    rows.append(("exports/mpi/2016-01-01/b.csv", 2, "0.5,Chile,Arica,Andes"))
    folder = tempfile.mkdtemp(prefix="mpi-")
    spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(0))
    ).write.parquet(f"{folder}/lines")
    ingest.read_exports_job(spark, f"{folder}/lines", exports.POVERTY, f"{folder}/rows", f"{folder}/bad")
    assert [r.region for r in spark.read.parquet(f"{folder}/rows").collect()] == ["Lima"]
    bad = {(r.file_name[-5], r.line_no): r.reason for r in spark.read.parquet(f"{folder}/bad").collect()}
    assert bad == {
        ("a", 3): "not a valid double in MPI",
        ("a", 4): "expected 4 fields, found 2",
        ("b", 2): "rejected file: no header line",
    }


def test_csv_readers_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up regions for the test.
    with open(f"{folder}/mpi.csv", "w") as fh:
        fh.write('MPI,extra,world_region,region,country\n0.5,x,"Andes, North",Lima,Peru\nNaN,y,W,R,C\n')
    got = csv_files.read_poverty_csv(spark, folder).collect()
    assert [tuple(r)[:3] for r in got] == [("Peru", "Lima", "Andes, North"), ("C", "R", "W")]
    inferred = csv_files.read_csv(spark, folder)
    assert dict(inferred.dtypes)["MPI"] == "double"
    with open(f"{folder}/bad.csv", "w") as fh:
        fh.write("MPI,world_region,region,country\nabc,W,R,C\n")
    with pytest.raises(PySparkException):
        csv_files.read_poverty_csv(spark, f"{folder}/bad.csv").collect()
    with open(f"{folder}/short.csv", "w") as fh:
        fh.write("MPI,world_region,country\n0.1,W,C\n")
    with pytest.raises(ValueError):
        csv_files.read_poverty_csv(spark, f"{folder}/short.csv")


def test_write_parquet_replaces_output(spark):
    path = tempfile.mkdtemp(prefix="pq-") + "/out"
    csv_files.write_parquet(spark.range(5), path)
    csv_files.write_parquet(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_validation_job_quarantines_every_malformed_line(spark, odd):
    import duckdb

    from plain_csv import read_kind

    folder = tempfile.mkdtemp(prefix="validate-")
    ingest.export_validation_job(spark, table_path(odd, "export_lines"), f"{folder}/report", f"{folder}/q")
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_name, arrived_at, line_no, line FROM read_parquet('{odd}/export_lines.parquet')").fetchall()
    con.close()
    expected = set()
    for kind in ("loans", "partners", "mpi"):
        expected |= set(read_kind(rows, kind)[1])
    got = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{folder}/q").collect()}
    assert got == expected
    report = spark.read.parquet(f"{folder}/report")
    assert report.count() == len({r[0] for r in rows})


def test_command_line_jobs(spark, tiny):
    from lendscope import jobs

    out = tempfile.mkdtemp(prefix="cli-")
    source = table_path(tiny, "export_lines")
    jobs.main(["funding-gap", source, f"{out}/loans", "--quarantine", f"{out}/bad"])
    jobs.main(["validate", source, f"{out}/report", f"{out}/bad-all"])
    loans = spark.read.parquet(f"{out}/loans")
    assert loans.columns == LOAN_COLUMNS and loans.count() > 0
    report = spark.read.parquet(f"{out}/report")
    assert report.where("kind = 'loans'").groupBy().sum("valid_lines").collect()[0][0] == loans.count()
