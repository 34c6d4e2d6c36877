"""Readers for the Parquet tables of a data folder.

Each reader binds the stored columns to the standard layout by name, so
Catalyst prunes the scan to the columns a query actually touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.schemas import LOAN_SCHEMA, PARTNER_SCHEMA, POVERTY_SCHEMA, conform
from lendscope.session import fresh_folder

LOANS_TABLE = "loan_requests"
PARTNERS_TABLE = "partner_themes"
POVERTY_TABLE = "poverty_regions"
EXPORT_LINES_TABLE = "export_lines"
SNAPSHOTS_TABLE = "loan_snapshots"
MANIFEST_TABLE = "export_manifest"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_loan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(base_dir, LOANS_TABLE)), LOAN_SCHEMA)


def read_partner_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(base_dir, PARTNERS_TABLE)), PARTNER_SCHEMA, ("sector",)
    )


def read_poverty_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(base_dir, POVERTY_TABLE)), POVERTY_SCHEMA)


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines: file_name, arrived_at, line_no, line."""
    return spark.read.parquet(table_path(base_dir, EXPORT_LINES_TABLE)).select(
        "file_name", "arrived_at", "line_no", "line"
    )


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The states loaded into the loan table: loan_id, snapshot_at, funded_amount."""
    return spark.read.parquet(table_path(base_dir, SNAPSHOTS_TABLE)).select("loan_id", "snapshot_at", "funded_amount")


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sender's list of export files: file_name, line_count."""
    return spark.read.parquet(table_path(base_dir, MANIFEST_TABLE)).select("file_name", "line_count")


def dealt_out(rows: DataFrame, *keys: str, together: int = 250_000) -> DataFrame:
    """``rows`` in parts of about ``together`` rows, with equal ``keys`` in one part.

    What groups or sorts them by these keys then needs no more memory in one task if
    the table grows. Without this, each task first gathers the rows of a whole file block.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // together)
    return rows.repartition(parts, *keys)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later steps start from there."""
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
