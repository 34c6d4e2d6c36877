"""Spending a funding budget on the loans closest to being funded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.ranking import sort_columns, top_per_group, top_rows
from lendscope.plans.funding import CLOSEST_ORDER

DEFAULT_BUDGET = 1_000_000


def budget_allocation_closest_first(loans: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Fund loans closest-first while the running total of gaps stays within ``budget``.

    Candidates are loans with a positive stored gap, each loan_id once (its
    first row in the closest-first order). The run stops at the first loan
    that no longer fits.

    How it scales: candidates are cut to gaps within the budget, then
    summarised per gap value. Because the order is gap-first, those per-gap
    totals alone fix how many loans the run funds. Only that many rows (at
    most ``budget`` / smallest gap, a bound set by the parameter, not the
    data) are then taken with an ordered top-k, and the running total is
    computed over them alone.
    """
    positive = loans.where((F.col("amount_needed") > 0) & (F.col("amount_needed") <= budget))
    per_loan = top_per_group(
        positive,
        ["loan_id"],
        CLOSEST_ORDER[:-1],
        ["amount_needed", "borrower_rating", "profile_popularity"],
    )
    levels = per_loan.groupBy("amount_needed").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("amount_needed").cast("long")).alias("spend")
    )
    by_gap = Window.orderBy("amount_needed").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("spent_before", F.coalesce(F.sum("spend").over(by_gap), F.lit(0)))
    # Loans funded at each gap level: all of them, or as many as the rest of
    # the budget pays for at the first level that does not fit whole.
    funded_here = F.least(
        F.col("loans"),
        F.greatest(F.lit(0), F.floor((F.lit(budget) - F.col("spent_before")) / F.col("amount_needed"))),
    )
    full = F.col("spent_before") + F.col("spend") <= budget
    first_short = F.min(F.when(~full, F.col("amount_needed"))).over(Window.partitionBy(F.lit(1)))
    levels = levels.withColumn("_first_short", first_short)
    counted = levels.where(
        F.col("_first_short").isNull() | (F.col("amount_needed") <= F.col("_first_short"))
    ).agg(F.coalesce(F.sum(funded_here), F.lit(0)).alias("k"))
    k = int(counted.first()["k"])
    if k == 0:
        return per_loan.limit(0).select(
            "loan_id",
            "amount_needed",
            F.lit(None).cast("long").alias("pick_order"),
            F.lit(None).cast("long").alias("cumulative_amount"),
        )
    picked = top_rows(per_loan, CLOSEST_ORDER, k)
    order = Window.orderBy(*sort_columns(CLOSEST_ORDER))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return picked.select(
        "loan_id",
        "amount_needed",
        F.row_number().over(order).cast("long").alias("pick_order"),
        F.sum(F.col("amount_needed").cast("long")).over(running).alias("cumulative_amount"),
    )


# Reference SQL (DuckDB dialect) for the default budget: a brute-force
# running total over every candidate, for the tests to compare against.
BUDGET_ALLOCATION_SQL = """
WITH firsts AS (
  SELECT loan_id, amount_needed, borrower_rating, profile_popularity
  FROM loan_requests WHERE amount_needed > 0
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY amount_needed ASC,
            borrower_rating DESC NULLS LAST, profile_popularity DESC NULLS LAST) = 1),
run AS (
  SELECT loan_id, amount_needed,
         row_number() OVER (ORDER BY amount_needed ASC, borrower_rating DESC NULLS LAST,
                            profile_popularity DESC NULLS LAST, loan_id ASC) AS pick_order,
         sum(amount_needed) OVER (ORDER BY amount_needed ASC, borrower_rating DESC NULLS LAST,
                                  profile_popularity DESC NULLS LAST, loan_id ASC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
  FROM firsts)
SELECT loan_id, amount_needed, pick_order::BIGINT AS pick_order,
       cumulative_amount::BIGINT AS cumulative_amount
FROM run WHERE cumulative_amount <= 1000000
"""
