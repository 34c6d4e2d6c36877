"""Continuous ingestion of loan export files with Structured Streaming.

Export lines land as Parquet files in a landing folder, in arrival order,
each export file arriving whole. ``start_export_ingest`` appends the valid
rows of any kind of export file (loans, partners, poverty) to a Parquet
table; for loans, three streaming jobs build on them:

* ``start_loan_ingest`` parses loan lines exactly as the batch job does
  and appends valid loans (gap recomputed) to a Parquet table, and
  malformed lines to a quarantine table. Each micro-batch becomes a folder of
  its own in both, which appears at once and only once, so a restart after a
  failure never duplicates or loses rows.
* ``start_country_totals`` and ``start_daily_sector_arrivals`` read that
  loan table as a stream and keep running aggregates in checkpointed state.
  Every update is written as a new version of a results table.

Every job takes an explicit checkpoint folder on shared storage; running it
again with the same folder resumes where it stopped.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope.plans.funding import checked_gap
from lendscope.schemas import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.sources import exports
from lendscope.sources.versioned import write_new_version

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# How long a line waits for the header of its file.
HEADER_WAIT = "1 hour"
# A file's lines are spread over this many join partitions.
SALTS = 16

# Loan rows in the ingest table carry where they came from.
INGEST_SCHEMA = T.StructType(
    list(LOAN_SCHEMA.fields)
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def export_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Export lines as a stream from the Parquet files of a landing folder."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def with_headers(lines: DataFrame, wait: str = HEADER_WAIT) -> DataFrame:
    """The lines of a stream, each with the first line of its file as ``header``.

    Files may be as old as they like: what counts is when the stream reads their
    lines. A line is kept in state (on disk, see ``RECOMMENDED_CONF``) for ``wait``.
    If its header isn't read within that time, it comes out without one. Streams get
    no adaptive skew handling, so each header is copied ``SALTS`` times and each
    line joins one of the copies, which spreads a large file over that many tasks.
    """
    seen = lines.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", "0 seconds")
    headers = seen.where("line_no = 1").select(
        F.col("file_name").alias("_file"),
        F.col("line").alias("header"),
        F.col("seen_at").alias("_seen_at"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    longest = F.expr(f"INTERVAL {wait}")
    same_file = (F.col("file_name") == F.col("_file")) & (F.pmod(F.col("line_no"), F.lit(SALTS)).cast("int") == F.col("_salt"))
    in_time = F.col("_seen_at").between(F.col("seen_at") - longest, F.col("seen_at") + longest)
    return seen.join(headers, same_file & in_time, "left").select(*lines.columns, "header")


def parse_with_headers(lines: DataFrame, kind: exports.ExportKind) -> DataFrame:
    """Lines that carry their ``header``, classified and typed by the rules of the batch readers (see ``exports.bind_lines``)."""
    headers = lines.where("header is not null").select("file_name", F.lit(1).alias("line_no"), F.col("header").alias("line")).distinct()
    return exports.bind_lines(lines, exports.headers_of(headers), kind)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _start_appends(
    lines: DataFrame, kind: exports.ExportKind, rows: list[Column | str], table: str, quarantine: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Append ``rows`` of valid lines to ``table`` and malformed lines to ``quarantine``, a folder of each for every batch.

    Lines are parsed once for both. A batch that is repeated after a failure finds
    the folders that it has already written and leaves them.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            parsed = parse_with_headers(batch, kind).persist()
            valid = parsed.where(F.col("status") == exports.VALID).select(*rows, "file_name", "line_no", "arrived_at")
            for part, target in ((valid, table), (exports.quarantine(parsed), quarantine)):
                with suppress(FileExistsError):
                    write_new_version(batch.sparkSession, part, target, number)
            parsed.unpersist()
        batch.unpersist()

    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now).start()


def start_export_ingest(
    spark: SparkSession,
    kind: exports.ExportKind,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
    header_wait: str = HEADER_WAIT,
) -> StreamingQuery:
    """Append valid rows of ``kind`` files to ``table`` and bad lines to ``quarantine``.

    Rows keep the kind's standard columns plus file_name, line_no and
    arrived_at, so every row can be traced to its line. Files may land in any
    order and however late. Lines without a header go to the quarantine once
    ``header_wait`` has passed.
    """
    lines = export_line_stream(spark, landing, files_per_batch).where(exports.of_kind(F.col("file_name"), kind))
    return _start_appends(with_headers(lines, header_wait), kind, kind.schema.names, table, quarantine, checkpoint, available_now)


def start_loan_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
    header_wait: str = HEADER_WAIT,
) -> StreamingQuery:
    """Append parsed loans (gap recomputed) to ``table`` and bad lines to ``quarantine``."""
    lines = export_line_stream(spark, landing, files_per_batch).where(exports.of_kind(F.col("file_name"), exports.LOANS))
    gap = checked_gap(F.col("loan_amount"), F.col("funded_amount")).alias("amount_needed")
    rows = [gap if c == "amount_needed" else c for c in LOAN_COLUMNS]
    return _start_appends(with_headers(lines, header_wait), exports.LOANS, rows, table, quarantine, checkpoint, available_now)


def ingested_loan_stream(spark: SparkSession, table: str) -> DataFrame:
    """The ingest table's rows as a stream."""
    return spark.readStream.schema(INGEST_SCHEMA).format("parquet").load(table)


def _versioned_sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_new_version(batch.sparkSession, batch, target)

    return write


def country_totals(ingested: DataFrame) -> DataFrame:
    """Running loan count and money per country."""
    agg = ingested.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("loan_amount").cast("long")).alias("total_loan_amount"),
        F.sum(F.col("funded_amount").cast("long")).alias("total_funded_amount"),
    )
    return agg.withColumn("pending_amount", F.col("total_loan_amount") - F.col("total_funded_amount"))


def daily_sector_arrivals(ingested: DataFrame) -> DataFrame:
    """Running loan lines and requested money per UTC arrival day and sector.

    No watermark drops anything here: a file landing late still adds to its
    own day.
    """
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    return ingested.groupBy(arrival_day.alias("arrival_day"), "business_sector").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("loan_amount").cast("long")).alias("total_loan_amount"),
    )


def _start_aggregate(aggregate: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _trigger(
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(target)),
        available_now,
    ).start()


def start_country_totals(
    spark: SparkSession, table: str, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep per-country totals of the ingest table, written as versions of ``target``."""
    return _start_aggregate(country_totals(ingested_loan_stream(spark, table)), target, checkpoint, available_now)


def start_daily_sector_arrivals(
    spark: SparkSession, table: str, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep per-day, per-sector arrival counts, written as versions of ``target``."""
    return _start_aggregate(
        daily_sector_arrivals(ingested_loan_stream(spark, table)), target, checkpoint, available_now
    )
