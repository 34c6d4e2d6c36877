"""Reading CSV files and writing Parquet.

Two ways to read a CSV with a header:

* ``read_csv`` lets Spark infer each column's type (one extra pass over the
  file); it is what an exploratory or one-off load uses.
* ``read_loans_csv`` and friends read every column as text and then bind
  and cast columns **by name** to the table layout. That skips the
  inference pass, keeps files with reordered or extra columns correct
  (binding by position would silently shift them), and, with ANSI casts,
  fails loudly on a malformed number instead of loading a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.schemas import LOAN_SCHEMA, PARTNER_SCHEMA, POVERTY_SCHEMA, conform

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, each column's type inferred by the reader."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def read_loans_csv(spark: SparkSession, path: str) -> DataFrame:
    """A loans CSV bound to the 13 loan columns by header name."""
    return conform(_read_text_columns(spark, path), LOAN_SCHEMA)


def read_partners_csv(spark: SparkSession, path: str) -> DataFrame:
    """A partner-themes CSV bound by header name; ``sector`` may be absent."""
    return conform(_read_text_columns(spark, path), PARTNER_SCHEMA, ("sector",))


def read_poverty_csv(spark: SparkSession, path: str) -> DataFrame:
    """A poverty-index CSV bound by header name."""
    return conform(_read_text_columns(spark, path), POVERTY_SCHEMA)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def register_views(spark: SparkSession, loans: DataFrame, partners: DataFrame, mpi: DataFrame | None = None) -> None:
    """Expose the tables to SQL as ``loan_requests``, ``partner_themes`` (and ``poverty_regions``)."""
    loans.createOrReplaceTempView("loan_requests")
    partners.createOrReplaceTempView("partner_themes")
    if mpi is not None:
        mpi.createOrReplaceTempView("poverty_regions")
