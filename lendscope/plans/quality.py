"""Data-quality views of the loan table: completeness, repeats and snapshots.

Loan ids repeat for two reasons: exact copies of a row, and later
snapshots of the same loan with more funding. These functions tell the two
apart and reduce the table to what downstream questions need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.schemas import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.sources.tables import dealt_out


def loan_null_profile(loans: DataFrame) -> DataFrame:
    """Per loan column: rows, nulls, blank strings and NaN values.

    One pass: all 13 x 3 counters are computed in a single aggregate, then
    turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in LOAN_SCHEMA.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__null"))
        if isinstance(field.dataType, T.StringType):
            blank = c.isNotNull() & c.rlike(r"(?U)^\s*$")
            aggs.append(F.count_if(blank).alias(f"{field.name}__blank"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{field.name}__blank"))
        if isinstance(field.dataType, T.DoubleType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{field.name}__nan"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{field.name}__nan"))
    wide = loans.agg(*aggs)
    stack_args = ", ".join(
        f"'{name}', `{name}__null`, `{name}__blank`, `{name}__nan`" for name in LOAN_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(LOAN_COLUMNS)}, {stack_args}) AS (column_name, null_count, blank_count, nan_count)",
        "_rows AS row_count",
    ).select("column_name", "row_count", "null_count", "blank_count", "nan_count")


def distinct_loan_rows(loans: DataFrame) -> DataFrame:
    """The loan table without exact repeated rows (null equals null, NaN equals NaN)."""
    return dealt_out(loans.select(*LOAN_COLUMNS), *LOAN_COLUMNS).distinct()


def repeated_loan_ids(loans: DataFrame) -> DataFrame:
    """Loan ids on two or more rows, with how many of those rows are distinct."""
    per_row = dealt_out(loans.select(*LOAN_COLUMNS), "loan_id").groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("loan_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("funded_amount").alias("min_funded"),
        F.max("funded_amount").alias("max_funded"),
    )
    return per_id.where(F.col("row_count") >= 2)


def latest_loan_rows(loans: DataFrame) -> DataFrame:
    """One row per loan_id: the snapshot with the most funding.

    Later snapshots only ever add funding, so the greatest
    ``funded_amount`` (nulls lowest) is the current state; the remaining
    columns break ties so the pick is deterministic.
    """
    key = F.struct(
        F.col("funded_amount").isNotNull().alias("_has_funding"),
        F.col("funded_amount").alias("_funding"),
        *[F.col(c) for c in LOAN_COLUMNS if c != "loan_id"],
    )
    best = dealt_out(loans, "loan_id").groupBy("loan_id").agg(F.max(key).alias("_row"))
    return best.select("loan_id", *[F.col(f"_row.{c}").alias(c) for c in LOAN_COLUMNS if c != "loan_id"])


def loan_current_snapshot(loans: DataFrame) -> DataFrame:
    """The loan table reduced to its current row per loan_id, in the standard order."""
    return latest_loan_rows(loans).select(*LOAN_COLUMNS)


# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.


def _null_profile_sql() -> str:
    parts = []
    for field in LOAN_SCHEMA.fields:
        name = field.name
        blank = (
            f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))"
            if isinstance(field.dataType, T.StringType)
            else "0"
        )
        nan = f"count(*) FILTER (WHERE isnan({name}))" if isinstance(field.dataType, T.DoubleType) else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, "
            f"({blank})::BIGINT AS blank_count, ({nan})::BIGINT AS nan_count FROM loan_requests"
        )
    return "\nUNION ALL\n".join(parts)


LOAN_NULL_PROFILE_SQL = _null_profile_sql()

_ALL_LOAN_COLUMNS_SQL = ", ".join(LOAN_COLUMNS)

DISTINCT_LOAN_ROWS_SQL = f"SELECT DISTINCT {_ALL_LOAN_COLUMNS_SQL} FROM loan_requests"

REPEATED_LOAN_IDS_SQL = f"""
WITH per_row AS (SELECT {_ALL_LOAN_COLUMNS_SQL}, count(*) AS copies FROM loan_requests
                 GROUP BY {_ALL_LOAN_COLUMNS_SQL})
SELECT loan_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       min(funded_amount) AS min_funded, max(funded_amount) AS max_funded
FROM per_row GROUP BY loan_id HAVING sum(copies) >= 2
"""
