"""Turning raw export lines into typed loan, partner and poverty rows.

Exports arrive as CSV files, stored one line per row (``file_name``,
``arrived_at``, ``line_no``, ``line``). Line 1 of each file is a header
naming its columns in any order, sometimes with extra columns, sometimes
missing one. Each data line is bound to its file's header **by name**:

* a file whose header lacks a required column is rejected whole;
* a data line is valid when it splits into exactly as many fields as the
  header and every non-empty numeric field parses as its type;
* blank lines are skipped; everything else lands in a quarantine with the
  file name, line number and reason.

Scale: headers are joined to their data lines on ``file_name``. The header
side has one row per file; adaptive execution broadcasts it when it proves
small and otherwise shuffles, splitting a file that holds a large share of
all lines across tasks (skew-join handling). Parsing itself is built-in
expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.csvline import csv_fields, is_blank, parses_as, unquote
from lendscope.schemas import LOAN_SCHEMA, PARTNER_SCHEMA, POVERTY_SCHEMA

_TYPE_NAMES = {T.LongType(): "bigint", T.IntegerType(): "int", T.DoubleType(): "double"}


@dataclass(frozen=True)
class ExportKind:
    """How one kind of export file (the folder after ``exports/``) is read."""

    folder: str
    schema: T.StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.optional]


LOANS = ExportKind("loans", LOAN_SCHEMA)
PARTNERS = ExportKind("partners", PARTNER_SCHEMA, ("sector",))
POVERTY = ExportKind("mpi", POVERTY_SCHEMA)
KINDS = (LOANS, PARTNERS, POVERTY)

# Outcome of each line.
VALID, MALFORMED, BLANK, HEADER = "valid", "malformed", "blank", "header"

PARSED_META = ["file_name", "kind", "arrived_at", "line_no", "status", "reason", "file_rejected"]


def file_kind(file_name: Column) -> Column:
    """The folder after ``exports/`` in a file name."""
    return F.regexp_extract(file_name, r"^exports/([^/]+)/", 1)


def of_kind(file_name: Column, kind: ExportKind) -> Column:
    """Files of one kind, as a prefix test that Parquet scans can push down."""
    return file_name.startswith(f"exports/{kind.folder}/")


def headers_of(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields (line 1)."""
    fields = csv_fields(F.col("line"))
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.when(fields.isNotNull(), F.transform(fields, unquote)).alias("_header"),
    )


def header_layout(headers: DataFrame, kind: ExportKind) -> DataFrame:
    """Per file: where each column of ``kind`` sits in its header, and what is missing.

    Computed once per file, so data lines only look up integer positions.
    """
    header = F.col("_header")

    def position(name: str) -> Column:
        return F.coalesce(F.array_position(header, F.lit(name)).cast("int"), F.lit(0))

    missing = F.array_compact(F.array(*[F.when(position(n) == 0, F.lit(n)) for n in kind.required]))
    rejected = header.isNull() | (F.size(missing) > 0)
    reject_reason = F.when(header.isNull(), F.lit("rejected file: no readable header")).otherwise(
        F.concat(F.lit("rejected file: missing column "), F.array_join(missing, ", "))
    )
    return headers.select(
        "file_name",
        F.size(header).alias("_width"),
        rejected.alias("file_rejected"),
        F.when(rejected, reject_reason).alias("_reject_reason"),
        *[position(f.name).alias(f"_pos_{f.name}") for f in kind.schema.fields],
    )


def _outcome() -> tuple[Column, Column]:
    """Status and reason of a line whose fields, width, file's fate and numbers have been looked at."""
    fields = F.col("_fields")
    reason = (
        F.when(F.col("file_rejected"), F.col("_reject_reason"))
        .when(fields.isNull(), F.lit("unbalanced quotes"))
        .when(F.size(fields) != F.col("_width"), F.format_string("expected %d fields, found %d", F.col("_width"), F.size(fields)))
        .otherwise(F.col("_numeric_problem"))
    )
    status = F.when(F.col("_is_header"), HEADER).when(F.col("_is_blank"), BLANK).when(reason.isNotNull(), MALFORMED).otherwise(VALID)
    return status, F.when(~F.col("_is_header") & ~F.col("_is_blank"), reason)


def bind_lines(lines: DataFrame, headers: DataFrame, kind: ExportKind) -> DataFrame:
    """Classify and type every line of ``kind`` files, given each file's header.

    Returns the metadata columns of ``PARSED_META`` followed by the typed
    columns of ``kind.schema`` (meaningful on valid lines only). The work is
    staged so that each line is split once and each header read once.
    """
    layout = header_layout(headers, kind)
    # Split each line before the join: a later filter on the outcome then
    # refers to the split fields as a column instead of inlining the split.
    prepared = lines.select(
        "file_name",
        "arrived_at",
        "line_no",
        (F.col("line_no") == 1).alias("_is_header"),
        is_blank(F.col("line")).alias("_is_blank"),
        csv_fields(F.col("line")).alias("_fields"),
    )
    matched = prepared.join(layout, on="file_name", how="left")
    joined = matched.select(
        "file_name",
        "arrived_at",
        "line_no",
        "_is_header",
        "_is_blank",
        F.coalesce(F.col("file_rejected"), F.lit(True)).alias("file_rejected"),
        F.coalesce(F.col("_reject_reason"), F.lit("rejected file: no header line")).alias("_reject_reason"),
        "_width",
        *[F.col(f"_pos_{f.name}") for f in kind.schema.fields],
        "_fields",
    )
    fields = F.col("_fields")
    with_raw = joined.select(
        "*",
        *[
            F.nullif(
                unquote(F.when(F.col(f"_pos_{f.name}") > 0, F.try_element_at(fields, F.col(f"_pos_{f.name}")))),
                F.lit(""),
            ).alias(f"_raw_{f.name}")
            for f in kind.schema.fields
        ],
    )

    problems = []
    for field in kind.schema.fields:
        type_name = _TYPE_NAMES.get(field.dataType)
        if type_name:
            raw = F.col(f"_raw_{field.name}")
            bad = raw.isNotNull() & ~parses_as(raw, type_name)
            problems.append(F.when(bad, F.lit(f"not a valid {type_name} in {field.name}")))
    numeric_problem = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    checked = with_raw.withColumn("_numeric_problem", numeric_problem)

    status, reason = _outcome()
    staged = checked.select(
        "file_name",
        F.lit(kind.folder).alias("kind"),
        "arrived_at",
        "line_no",
        status.alias("status"),
        reason.alias("reason"),
        "file_rejected",
        *[F.col(f"_raw_{f.name}") for f in kind.schema.fields],
    )
    # Valid lines parse by construction, so a plain try_cast binds them; on
    # other lines the typed columns are never read.
    typed = [F.col(f"_raw_{f.name}").try_cast(f.dataType).alias(f.name) for f in kind.schema.fields]
    return staged.select(*PARSED_META, *typed)


def parse_export_files(lines: DataFrame, kind: ExportKind) -> DataFrame:
    """Every line of the ``kind`` files, classified and typed (see ``bind_lines``)."""
    files = lines.where(of_kind(F.col("file_name"), kind))
    return bind_lines(files, headers_of(files), kind)


def valid_rows(parsed: DataFrame, kind: ExportKind) -> DataFrame:
    """The typed rows of valid data lines, in the kind's standard column order."""
    return parsed.where(F.col("status") == VALID).select(*[f.name for f in kind.schema.fields])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that could not be read: file name, line number and reason."""
    return parsed.where(F.col("status") == MALFORMED).select("file_name", "line_no", "reason")


def read_loan_files(lines: DataFrame) -> DataFrame:
    """Typed loan rows from the valid lines of accepted loan files, stored gap kept."""
    return valid_rows(parse_export_files(lines, LOANS), LOANS)


def read_partner_files(lines: DataFrame) -> DataFrame:
    """Typed partner theme rows from partner files; ``sector`` may be absent."""
    return valid_rows(parse_export_files(lines, PARTNERS), PARTNERS)


def read_poverty_file(lines: DataFrame) -> DataFrame:
    """Typed poverty region rows from the poverty index export."""
    return valid_rows(parse_export_files(lines, POVERTY), POVERTY)


def _numeric_problem(kind: ExportKind, position) -> Column:
    """First non-empty numeric field of ``kind`` that does not parse, as a reason."""
    problems = []
    for field in kind.schema.fields:
        type_name = _TYPE_NAMES.get(field.dataType)
        if type_name:
            pos = position(field.name)
            raw = F.nullif(unquote(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))), F.lit(""))
            problems.append(F.when(raw.isNotNull() & ~parses_as(raw, type_name), F.lit(f"not a valid {type_name} in {field.name}")))
    return F.coalesce(*problems) if problems else F.lit(None).cast("string")


def parse_all_exports(lines: DataFrame) -> DataFrame:
    """Every line of every export file, classified (metadata columns only).

    One pass over the lines: each file's header is read once and laid out
    for its own kind, and each line is split once. Files in a folder with no
    known layout are rejected whole.
    """
    headers = headers_of(lines).withColumn("_kind", file_kind(F.col("file_name")))
    header = F.col("_header")
    layout_cols = [F.size(header).alias("_width")]
    rejected_by_kind = F.lit(True)
    reason_by_kind = F.lit("rejected file: unknown kind")
    for kind in KINDS:
        def position(name: str, kind: ExportKind = kind) -> Column:
            return F.coalesce(F.array_position(header, F.lit(name)).cast("int"), F.lit(0))

        missing = F.array_compact(F.array(*[F.when(position(n) == 0, F.lit(n)) for n in kind.required]))
        rejected = header.isNull() | (F.size(missing) > 0)
        reason = F.when(header.isNull(), F.lit("rejected file: no readable header")).otherwise(
            F.concat(F.lit("rejected file: missing column "), F.array_join(missing, ", "))
        )
        is_kind = F.col("_kind") == kind.folder
        rejected_by_kind = F.when(is_kind, rejected).otherwise(rejected_by_kind)
        reason_by_kind = F.when(is_kind, reason).otherwise(reason_by_kind)
        layout_cols += [
            position(f.name).alias(f"_pos_{kind.folder}_{f.name}")
            for f in kind.schema.fields
            if f.dataType in _TYPE_NAMES
        ]
    layout = headers.select(
        "file_name",
        rejected_by_kind.alias("_file_rejected"),
        F.when(rejected_by_kind, reason_by_kind).alias("_reject_reason"),
        *layout_cols,
    )
    prepared = lines.select(
        "file_name",
        file_kind(F.col("file_name")).alias("kind"),
        "arrived_at",
        "line_no",
        (F.col("line_no") == 1).alias("_is_header"),
        is_blank(F.col("line")).alias("_is_blank"),
        csv_fields(F.col("line")).alias("_fields"),
    )
    joined = prepared.join(layout.withColumnRenamed("_reject_reason", "_known_reason"), on="file_name", how="left").select(
        "*",
        F.coalesce(F.col("_file_rejected"), F.lit(True)).alias("file_rejected"),
        F.coalesce(F.col("_known_reason"), F.lit("rejected file: no header line")).alias("_reject_reason"),
    )
    problem = F.lit(None).cast("string")
    for kind in KINDS:
        kind_problem = _numeric_problem(kind, lambda name, k=kind: F.col(f"_pos_{k.folder}_{name}"))
        problem = F.when(F.col("kind") == kind.folder, kind_problem).otherwise(problem)
    checked = joined.withColumn("_numeric_problem", problem)
    status, reason = _outcome()
    return checked.select(
        "file_name", "kind", "arrived_at", "line_no", status.alias("status"), reason.alias("reason"), "file_rejected"
    )


def export_file_validation(lines: DataFrame) -> DataFrame:
    """One row per export file: accepted or rejected, and its line counts.

    ``delay_days`` is the days from the date in the file name to the UTC
    date the file arrived.
    """
    return file_report(parse_all_exports(lines))


def file_report(parsed: DataFrame) -> DataFrame:
    """Per-file summary of classified lines (see ``export_file_validation``)."""
    status = F.col("status")
    per_file = parsed.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.min("arrived_at").alias("arrived_at"),
        F.max(F.col("file_rejected").cast("int")).alias("_rejected"),
        F.count_if(status == VALID).alias("valid_lines"),
        F.count_if(status == MALFORMED).alias("malformed_lines"),
        F.count_if(status == BLANK).alias("blank_lines"),
    )
    named_day = F.to_date(F.regexp_extract(F.col("file_name"), r"^exports/[^/]+/(\d{4}-\d{2}-\d{2})/", 1))
    # Whole UTC days since the epoch, independent of the session time zone.
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    return per_file.select(
        "file_name",
        "kind",
        "arrived_at",
        F.date_diff(arrival_day, named_day).cast("int").alias("delay_days"),
        (F.col("_rejected") == 1).alias("rejected"),
        "valid_lines",
        "malformed_lines",
        "blank_lines",
    )
