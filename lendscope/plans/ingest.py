"""Batch ingestion of raw exports: the funding-gap job, export validation and snapshot upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.plans.funding import with_amount_needed
from lendscope.plans.report import nine_question_report
from lendscope.schemas import LOAN_COLUMNS
from lendscope.sources import exports
from lendscope.sources.tables import dealt_out, stored
from lendscope.sources.versioned import latest_version_path, next_version, write_new_version

# Which export line a stored loan state came from; null for rows of the first table.
ORIGIN = {"arrived_at": "timestamp", "file_name": "string", "line_no": "long"}


def read_exports_job(spark: SparkSession, source: str, kind: exports.ExportKind, target: str, quarantine_target: str) -> None:
    """Write the typed rows of ``kind`` files to ``target`` and their malformed lines to ``quarantine_target``."""
    parsed = exports.parse_export_files(spark.read.parquet(source), kind)
    exports.valid_rows(parsed, kind).write.parquet(target)
    exports.quarantine(parsed).write.parquet(quarantine_target)


def funding_gap_job(spark: SparkSession, source: str, target: str, quarantine_target: str | None = None) -> None:
    """Read raw loan export lines, recompute each loan's gap, write Parquet.

    ``source`` is a Parquet folder of export lines (file_name, arrived_at,
    line_no, line). Valid lines of accepted loan files become loan rows with
    ``amount_needed`` recomputed and are written to ``target``, replacing
    earlier output. Malformed lines and lines of rejected files go to
    ``quarantine_target`` (default: ``target`` + ``_quarantine``) with their
    file name, line number and reason.

    Each output is one pass over the source, so no lines are kept on executors.
    """
    parsed = exports.parse_export_files(spark.read.parquet(source), exports.LOANS)
    loans = with_amount_needed(exports.valid_rows(parsed, exports.LOANS))
    loans.write.mode("overwrite").parquet(target)
    exports.quarantine(parsed).write.mode("overwrite").parquet(quarantine_target or f"{target.rstrip('/')}_quarantine")


def export_validation_job(spark: SparkSession, source: str, report_target: str, quarantine_target: str) -> None:
    """Validate every export file under ``source``: a per-file report and a quarantine.

    The report has one row per file (accepted or rejected, line counts,
    delay); the quarantine lists every malformed line with its file name,
    line number and reason. Each is one pass over the source.
    """
    parsed = exports.parse_all_exports(spark.read.parquet(source))
    exports.file_report(parsed).write.mode("overwrite").parquet(report_target)
    exports.quarantine(parsed).write.mode("overwrite").parquet(quarantine_target)


def newest_export_rows(lines: DataFrame, kind: exports.ExportKind = exports.LOANS) -> DataFrame:
    """Valid lines of one kind with the order that decides which is newest."""
    parsed = exports.parse_export_files(lines, kind)
    return parsed.where(F.col("status") == exports.VALID).select(*kind.schema.names, *ORIGIN)


def _with_origin(loans: DataFrame) -> DataFrame:
    origin = [F.col(c) if c in loans.columns else F.lit(None).cast(kind).alias(c) for c, kind in ORIGIN.items()]
    return loans.select(*LOAN_COLUMNS, *origin)


def upsert_loan_snapshots(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge loan snapshots into the loan table so each loan_id keeps its latest state.

    ``updates`` are loan rows from export files with ``arrived_at``,
    ``file_name`` and ``line_no``. The result has these too, so that a later
    merge of older exports changes nothing. Any export line is newer than a row
    without them; between lines, later arrival wins, then the greater file name,
    then the greater line number. A loan with no export line keeps the table row
    with the most funding (nulls lowest). Values are taken unchanged,
    ``amount_needed`` included.

    One grouped ``max`` over a struct picks each winner, in parts of the table
    that stay as large when it grows.
    """
    rows = _with_origin(current).unionByName(_with_origin(updates))
    payload = [c for c in LOAN_COLUMNS if c != "loan_id"]
    newest = F.struct(
        F.col("file_name").isNotNull().alias("_from_export"),
        *ORIGIN,
        F.col("funded_amount").isNotNull().alias("_has_funding"),
        F.col("funded_amount").alias("_funding"),
        *payload,
    )
    best = dealt_out(rows, "loan_id").groupBy("loan_id").agg(F.max(newest).alias("_row"))
    return best.select("loan_id", *[F.col(f"_row.{c}").alias(c) for c in [*payload, *ORIGIN]])


def _newer(updates: DataFrame, table: DataFrame) -> DataFrame:
    """The updates that would change the stored state of their loan."""
    new, old = updates.alias("new"), table.alias("old")
    came = {side: F.struct(*(F.col(f"{side}.{c}") for c in ORIGIN)) for side in ("new", "old")}
    same_or_later = F.col("new.loan_id").eqNullSafe(F.col("old.loan_id")) & F.col("old.file_name").isNotNull() & (came["old"] >= came["new"])
    return new.join(old, same_or_later, "left_anti")


def loan_snapshot_upsert_job(spark: SparkSession, table: str, export_source: str, initial: str | None = None) -> str:
    """Merge export snapshots into the versioned loan table at ``table``.

    The current state is the table's latest committed version or, for the
    first run, the Parquet loan table at ``initial``. The merged result is
    written as a new version that becomes current atomically. If another run
    commits one meanwhile, the merge starts again from that. Exports that hold
    nothing newer than the table add no version. Returns the current version's folder.
    """
    updates = stored(newest_export_rows(spark.read.parquet(export_source)), "loan-updates")  # parsed once
    while True:
        version = next_version(spark, table)  # taken before reading, so a commit in between is noticed
        latest = latest_version_path(spark, table)
        if latest is None and initial is None:
            raise ValueError(f"{table} has no committed version and no initial table was given")
        current = spark.read.parquet(latest or initial)
        if latest and _newer(updates, _with_origin(current)).isEmpty():
            return latest
        try:
            return write_new_version(spark, upsert_loan_snapshots(current, updates), table, version)
        except FileExistsError:
            continue


def table_refresh_job(spark: SparkSession, tables: dict[str, DataFrame], lines: DataFrame, target: str, loaded: DataFrame | None = None) -> None:
    """Load export files into the three tables, and answer the nine questions from the result.

    ``tables`` are ``loan_requests``, ``partner_themes`` and ``poverty_regions``, which
    stay as they are; the refreshed ones go to the new folder ``target``:

    * A loan in the files replaces all rows of its loan_id with its newest line. Later
      arrival is newer, then the greater file name, then the greater line number.
    * Partner lines are added. ``loaded`` lists the partner files that the tables hold
      already, by ``file_name`` and ``arrived_at``; those aren't added again.
    * The newest poverty file replaces the whole table.

    Lines without a loan_id, partner_id or country, respectively, are left out.
    ``target`` also gets ``loaded_files`` (for the next run), ``quarantine``, ``answers``
    and ``changes``, which counts the rows of each table before and after. A second run
    on the refreshed tables, the same files and ``loaded_files`` changes no table.
    """
    loans, partners, poverty = (newest_export_rows(lines, kind) for kind in (exports.LOANS, exports.PARTNERS, exports.POVERTY))
    arrivals = ["file_name", "arrived_at"]
    partner_rows = partners.where("partner_id is not null")
    if loaded is not None:
        partner_rows = partner_rows.join(loaded.select(arrivals), arrivals, "left_anti")
    newest = F.max(F.struct(*ORIGIN, *(c for c in LOAN_COLUMNS if c != "loan_id")))
    loan_rows = loans.where("loan_id is not null").groupBy("loan_id").agg(newest.alias("_row")).select("loan_id", "_row.*")
    poverty_rows = poverty.where("country is not null")
    last = poverty_rows.orderBy(*(F.desc(c) for c in ORIGIN)).select("file_name").head()
    added = {
        "loan_requests": loan_rows,
        "partner_themes": partner_rows,
        "poverty_regions": poverty_rows.where(F.col("file_name") == (last.file_name if last else None)),
    }
    kept = {
        "loan_requests": tables["loan_requests"].join(loan_rows.select("loan_id"), "loan_id", "left_anti"),
        "partner_themes": tables["partner_themes"],
        "poverty_regions": tables["poverty_regions"].where(F.lit(last is None)),
    }
    changes = []
    for name, table in tables.items():
        path = f"{target}/{name}.parquet"
        # The file rows are stored first: they are added and counted, and parsing them is the costly part.
        added[name].select(table.columns).write.parquet(f"{target}/added/{name}.parquet")
        new = spark.read.parquet(f"{target}/added/{name}.parquet")
        kept[name].select(table.columns).unionByName(new).write.parquet(path)
        before, more, after = table.count(), new.count(), spark.read.parquet(path).count()
        changes.append((name, before, before + more - after, more, after))
    columns = "table_name string, rows_before long, rows_removed long, rows_added long, rows_after long"
    spark.createDataFrame(changes, columns).coalesce(1).write.parquet(f"{target}/changes.parquet")

    seen = partners.select(arrivals)
    (seen if loaded is None else seen.union(loaded.select(arrivals))).distinct().write.parquet(f"{target}/loaded_files.parquet")
    exports.quarantine(exports.parse_all_exports(lines)).write.parquet(f"{target}/quarantine.parquet")
    refreshed = (spark.read.parquet(f"{target}/{name}.parquet") for name in ("loan_requests", "partner_themes", "poverty_regions"))
    nine_question_report(spark, *refreshed).write.parquet(f"{target}/answers.parquet")
