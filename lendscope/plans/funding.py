"""Funding gaps: how much each loan, country or the whole book still needs.

The stored ``amount_needed`` and the recomputed ``loan_amount -
funded_amount`` can disagree; each function states which one it uses.
Totals of requested and funded money are summed separately and subtracted
afterwards, so a row with one amount missing still counts on the side it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import rank_rows, top_per_group, top_rows
from lendscope.schemas import LOAN_COLUMNS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# The order in which loans are "closest to being funded": smallest stored
# gap, then best rating, then most viewed profile, then lowest id.
CLOSEST_ORDER = [
    "amount_needed",
    ("borrower_rating", "desc"),
    ("profile_popularity", "desc"),
    "loan_id",
]


def checked_gap(loan_amount: Column, funded_amount: Column) -> Column:
    """``loan_amount - funded_amount`` as int; raises on overflow, never wraps."""
    diff = loan_amount.cast("long") - funded_amount.cast("long")
    return F.when(diff.isNull(), F.lit(None).cast("int")).when(
        diff.between(INT_MIN, INT_MAX), diff.cast("int")
    ).otherwise(F.raise_error(F.lit("integer overflow in loan_amount - funded_amount")).cast("int"))


def with_amount_needed(loans: DataFrame) -> DataFrame:
    """Every loan row with ``amount_needed`` recomputed, in the 13-column order."""
    gap = checked_gap(F.col("loan_amount"), F.col("funded_amount")).alias("amount_needed")
    return loans.select(*[gap if c == "amount_needed" else F.col(c) for c in LOAN_COLUMNS])


def total_amount_needed(loans: DataFrame) -> DataFrame:
    """Sum of the stored gap over all rows, 0 when there is none."""
    return loans.agg(
        F.coalesce(F.sum(F.col("amount_needed").cast("long")), F.lit(0).cast("long")).alias(
            "total_amount_needed"
        )
    )


def min_amount_needed(loans: DataFrame) -> DataFrame:
    """The smallest stored gap (null when no row has one)."""
    return loans.agg(F.min("amount_needed").alias("min_amount_needed"))


def _closest_projection(df: DataFrame, leading: list[str]) -> DataFrame:
    return df.select(
        *leading,
        "loan_id",
        "borrower_name",
        "loan_amount",
        "funded_amount",
        checked_gap(F.col("loan_amount"), F.col("funded_amount")).alias("amount_needed"),
        (F.col("borrower_rating") / 5 * 100).alias("rating_pct"),
        *(["country"] if "country" not in leading else []),
        "business_sector",
    )


def closest_to_funded(loans: DataFrame) -> DataFrame:
    """The loan closest to being funded.

    Ranks on the stored gap but reports the recomputed one, so an over- or
    fully funded loan can win. One ordered top-1 over a single scan.
    """
    candidates = loans.where(F.col("amount_needed").isNotNull())
    return _closest_projection(top_rows(candidates, CLOSEST_ORDER, 1), [])


def closest_to_funded_top_k(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` loans closest to being funded, ranked 1..k."""
    candidates = loans.where(F.col("amount_needed").isNotNull()).select(
        "loan_id",
        F.col("amount_needed"),
        "borrower_rating",
        "profile_popularity",
        "country",
        "business_sector",
    )
    top = rank_rows(top_rows(candidates, CLOSEST_ORDER, k), CLOSEST_ORDER, "pick_rank")
    return top.select(
        F.col("pick_rank").cast("int"),
        "loan_id",
        F.col("amount_needed").alias("stored_amount_needed"),
        "borrower_rating",
        "profile_popularity",
        "country",
        "business_sector",
    )


def closest_to_funded_per_country(loans: DataFrame) -> DataFrame:
    """For each country, its loan closest to being funded (same rule as the global pick)."""
    candidates = loans.where(F.col("country").isNotNull() & F.col("amount_needed").isNotNull())
    best = top_per_group(
        candidates,
        ["country"],
        CLOSEST_ORDER,
        ["loan_id", "borrower_name", "loan_amount", "funded_amount", "borrower_rating", "business_sector"],
    )
    return _closest_projection(best, ["country"])


def funding_totals(loans: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: loan rows, requested, funded and pending money."""
    agg = loans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("loan_amount").cast("long")).alias("total_loan_amount"),
        F.sum(F.col("funded_amount").cast("long")).alias("total_funded_amount"),
    )
    return agg.withColumn(
        "pending_amount", F.col("total_loan_amount") - F.col("total_funded_amount")
    )


def funding_by_country(loans: DataFrame) -> DataFrame:
    """Loan count, requested, funded and pending money for every country."""
    return funding_totals(loans.where(F.col("country").isNotNull()), ["country"])


def amount_needed_mismatches(loans: DataFrame) -> DataFrame:
    """Rows whose stored gap disagrees with requested minus funded."""
    computed = checked_gap(F.col("loan_amount"), F.col("funded_amount"))
    rows = loans.where(
        F.col("loan_amount").isNotNull()
        & F.col("funded_amount").isNotNull()
        & F.col("amount_needed").isNotNull()
    ).select(
        "loan_id",
        "loan_amount",
        "funded_amount",
        F.col("amount_needed").alias("stored_amount_needed"),
        computed.alias("computed_amount_needed"),
    )
    rows = rows.where(F.col("stored_amount_needed") != F.col("computed_amount_needed"))
    return rows.withColumn(
        "difference",
        checked_gap(F.col("stored_amount_needed"), F.col("computed_amount_needed")),
    )


# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.

CLOSEST_ORDER_SQL = (
    "l.amount_needed ASC, l.borrower_rating DESC NULLS LAST, l.profile_popularity DESC NULLS LAST, "
    "l.loan_id ASC"
)

WITH_AMOUNT_NEEDED_SQL = """
SELECT loan_id, borrower_name, profile_popularity, loan_amount, funded_amount,
       (loan_amount - funded_amount)::INTEGER AS amount_needed, lars_ratio, posted_date,
       planned_expiration_date, borrower_rating, country, business_sector, business_activity
FROM loan_requests
"""

TOTAL_AMOUNT_NEEDED_SQL = (
    "SELECT coalesce(sum(amount_needed), 0)::BIGINT AS total_amount_needed FROM loan_requests"
)

MIN_AMOUNT_NEEDED_SQL = "SELECT min(amount_needed) AS min_amount_needed FROM loan_requests"

CLOSEST_TO_FUNDED_SQL = f"""
SELECT loan_id, borrower_name, loan_amount, funded_amount,
       (loan_amount - funded_amount)::INTEGER AS amount_needed,
       borrower_rating / 5 * 100 AS rating_pct, country, business_sector
FROM loan_requests l WHERE l.amount_needed IS NOT NULL
ORDER BY {CLOSEST_ORDER_SQL}
LIMIT 1
"""

CLOSEST_TO_FUNDED_TOP_10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {CLOSEST_ORDER_SQL}) AS INTEGER) AS pick_rank, loan_id,
       amount_needed AS stored_amount_needed, borrower_rating, profile_popularity, country,
       business_sector
FROM loan_requests l WHERE l.amount_needed IS NOT NULL
QUALIFY pick_rank <= 10
"""

CLOSEST_TO_FUNDED_PER_COUNTRY_SQL = f"""
SELECT country, loan_id, borrower_name, loan_amount, funded_amount,
       (loan_amount - funded_amount)::INTEGER AS amount_needed,
       borrower_rating / 5 * 100 AS rating_pct, business_sector
FROM loan_requests l
WHERE l.country IS NOT NULL AND l.amount_needed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.country ORDER BY {CLOSEST_ORDER_SQL}) = 1
"""

FUNDING_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS loan_count, sum(loan_amount)::BIGINT AS total_loan_amount,
       sum(funded_amount)::BIGINT AS total_funded_amount,
       (sum(loan_amount) - sum(funded_amount))::BIGINT AS pending_amount
FROM loan_requests WHERE country IS NOT NULL GROUP BY country
"""

AMOUNT_NEEDED_MISMATCHES_SQL = """
SELECT loan_id, loan_amount, funded_amount, amount_needed AS stored_amount_needed,
       (loan_amount - funded_amount)::INTEGER AS computed_amount_needed,
       (amount_needed - (loan_amount - funded_amount))::INTEGER AS difference
FROM loan_requests
WHERE loan_amount IS NOT NULL AND funded_amount IS NOT NULL AND amount_needed IS NOT NULL
  AND amount_needed <> loan_amount - funded_amount
"""
