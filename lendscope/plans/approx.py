"""Estimates from mergeable sketches, for questions where an exact answer
would need a shuffle of every distinct value.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation: each task builds a fixed-size sketch per
  group and only the sketches are shuffled.
* Quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of 1/10000 of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import top_rows
from lendscope.plans.matching import specialist_matches

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_borrowers_by_country(loans: DataFrame) -> DataFrame:
    """Estimated distinct borrower names per country, with its exact loan rows."""
    return (
        loans.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.approx_count_distinct("borrower_name", DISTINCT_RSD).alias("distinct_borrowers_est"),
            F.count(F.lit(1)).alias("loan_count"),
        )
    )


def approx_sector_specialist_count(partners: DataFrame, loans: DataFrame) -> DataFrame:
    """Estimated distinct partners whose theme contains each loan sector (0 stays 0)."""
    sectors = loans.select("business_sector").where(F.col("business_sector").isNotNull()).distinct()
    est = specialist_matches(partners, loans).groupBy("business_sector").agg(
        F.approx_count_distinct("partner_id", DISTINCT_RSD).alias("lender_count_est")
    )
    return sectors.join(est, on="business_sector", how="left").select(
        "business_sector",
        F.coalesce(F.col("lender_count_est"), F.lit(0).cast("long")).alias("lender_count_est"),
    )


def funding_ratio_quantiles_by_sector(loans: DataFrame) -> DataFrame:
    """Median and 90th percentile of funded share (funded / requested) per sector."""
    rows = loans.where(
        F.col("business_sector").isNotNull()
        & F.col("funded_amount").isNotNull()
        & (F.col("loan_amount") > 0)
    ).select("business_sector", (F.col("funded_amount") / F.col("loan_amount")).alias("ratio"))
    agg = rows.groupBy("business_sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ratio", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("business_sector", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_activities(loans: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent business activities with their loan rows.

    Activity counts are small per task after partial aggregation, so they
    are counted exactly; the report keeps only the top ``k``.
    """
    counts = (
        loans.where(F.col("business_activity").isNotNull())
        .groupBy("business_activity")
        .agg(F.count(F.lit(1)).alias("count_est"))
    )
    return top_rows(counts, [("count_est", "desc"), "business_activity"], k)
