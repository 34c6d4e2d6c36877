"""Lending-partner totals and coverage, aggregated over partner theme rows.

A partner has many theme rows (one per theme, country and region), and a
dozen large partners hold a big share of them. All of these are plain
grouped aggregates, so partial aggregation shrinks a hot partner's rows
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import top_per_group


def clean_lender_name():
    """Lender names differ between rows only by trailing spaces."""
    return F.rtrim(F.col("lender_name"))


def lender_lending_totals(partners: DataFrame) -> DataFrame:
    """Per partner: name, theme rows, loans and money lent, and its reach."""
    return (
        partners.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(
            F.min(clean_lender_name()).alias("lender_name"),
            F.count(F.lit(1)).alias("theme_rows"),
            F.sum(F.col("number_of_loans").cast("long")).alias("total_loans"),
            F.sum(F.col("loaned_amount_for_theme_region_combo").cast("long")).alias("total_amount"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("loan_theme_type").alias("themes"),
        )
    )


def partner_poverty_reach(partners: DataFrame, mpi: DataFrame) -> DataFrame:
    """Per partner, the mean poverty of the regions that it lends in, weighted by its loans there.

    A region's poverty is the highest index known for it. Loans in regions without
    one count in ``total_loans`` only. Rows are summed up by partner and region
    first, so what meets the poverty table is no larger than the number of regions
    that each partner serves.
    """
    poverty = mpi.where("MPI is not null and not isnan(MPI)").dropna(subset=["country", "region"]).groupBy("country", "region").agg(F.max("MPI").alias("MPI"))
    served = partners.where("partner_id is not null").groupBy("partner_id", "country", "region").agg(
        F.min(clean_lender_name()).alias("lender_name"), F.sum(F.col("number_of_loans").cast("long")).alias("loans")
    )
    loans = F.col("loans")
    rated = F.coalesce(F.sum(F.when(F.col("MPI").isNotNull(), loans)), F.lit(0))
    return served.join(poverty, ["country", "region"], "left").groupBy("partner_id").agg(
        F.min("lender_name").alias("lender_name"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("total_loans"),
        rated.alias("rated_loans"),
        F.when(rated != 0, F.sum(F.col("MPI") * loans) / F.nullif(rated, F.lit(0))).alias("mean_mpi"),
    )


def top_lender_by_amount_per_country(partners: DataFrame) -> DataFrame:
    """For every country, the partner that lent the most money there (summed over its rows)."""
    per_partner = (
        partners.where(F.col("country").isNotNull() & F.col("partner_id").isNotNull())
        .groupBy("country", "partner_id")
        .agg(
            F.sum(F.col("loaned_amount_for_theme_region_combo").cast("long")).alias("country_amount"),
            F.min(clean_lender_name()).alias("lender_name"),
        )
        .where(F.col("country_amount").isNotNull())
    )
    best = top_per_group(
        per_partner,
        ["country"],
        [("country_amount", "desc"), "partner_id"],
        ["partner_id", "lender_name", "country_amount"],
    )
    return best.select("country", "partner_id", "lender_name", "country_amount")


def partner_coverage_by_country(partners: DataFrame) -> DataFrame:
    """Per country: distinct partners, theme rows, distinct themes and regions, loans reported."""
    return (
        partners.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count_distinct("partner_id").alias("partners"),
            F.count(F.lit(1)).alias("theme_rows"),
            F.count_distinct("loan_theme_type").alias("themes"),
            F.count_distinct("region").alias("regions"),
            F.sum(F.col("number_of_loans").cast("long")).alias("total_loans"),
        )
    )



def lender_concentration_by_country(partners: DataFrame) -> DataFrame:
    """How concentrated each country's lending is among its partners.

    Per country: partners with reported loans, total reported loans, the
    partner with the most loans there (ties: smallest id) and its share, and
    the Herfindahl index (sum of squared partner shares; 1 means a single
    lender). Partner totals are aggregated first, so the second step
    handles one row per (country, partner).
    """
    per_partner = (
        partners.where(F.col("country").isNotNull() & F.col("partner_id").isNotNull())
        .groupBy("country", "partner_id")
        .agg(F.sum(F.col("number_of_loans").cast("long")).alias("loans"))
        .where(F.col("loans").isNotNull())
    )
    totals = per_partner.groupBy("country").agg(
        F.count(F.lit(1)).alias("partners"),
        F.sum("loans").alias("total_loans"),
        F.sum(F.col("loans").cast("double") * F.col("loans").cast("double")).alias("_squares"),
    )
    top = top_per_group(per_partner, ["country"], [("loans", "desc"), "partner_id"], ["partner_id", "loans"])
    joined = totals.join(top, on="country")
    share = F.when(F.col("total_loans") > 0, F.col("loans") / F.col("total_loans"))
    hhi = F.when(
        F.col("total_loans") > 0,
        F.col("_squares") / (F.col("total_loans").cast("double") * F.col("total_loans").cast("double")),
    )
    return joined.select(
        "country",
        "partners",
        "total_loans",
        F.col("partner_id").alias("top_partner_id"),
        share.alias("top_partner_share"),
        hhi.alias("hhi"),
    )

# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.

LENDER_LENDING_TOTALS_SQL = """
SELECT partner_id, min(rtrim(lender_name)) AS lender_name, count(*)::BIGINT AS theme_rows,
       sum(number_of_loans)::BIGINT AS total_loans,
       sum(loaned_amount_for_theme_region_combo)::BIGINT AS total_amount,
       count(DISTINCT country)::BIGINT AS countries, count(DISTINCT loan_theme_type)::BIGINT AS themes
FROM partner_themes WHERE partner_id IS NOT NULL GROUP BY partner_id
"""

TOP_LENDER_BY_AMOUNT_PER_COUNTRY_SQL = """
SELECT country, partner_id, min(rtrim(lender_name)) AS lender_name,
       sum(loaned_amount_for_theme_region_combo)::BIGINT AS country_amount
FROM partner_themes WHERE country IS NOT NULL AND partner_id IS NOT NULL
GROUP BY country, partner_id
HAVING sum(loaned_amount_for_theme_region_combo) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY country_amount DESC, partner_id ASC) = 1
"""

PARTNER_COVERAGE_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT partner_id)::BIGINT AS partners, count(*)::BIGINT AS theme_rows,
       count(DISTINCT loan_theme_type)::BIGINT AS themes, count(DISTINCT region)::BIGINT AS regions,
       sum(number_of_loans)::BIGINT AS total_loans
FROM partner_themes WHERE country IS NOT NULL GROUP BY country
"""

LENDER_CONCENTRATION_BY_COUNTRY_SQL = """
WITH p AS (SELECT country, partner_id, sum(number_of_loans) AS loans FROM partner_themes
           WHERE country IS NOT NULL AND partner_id IS NOT NULL GROUP BY country, partner_id
           HAVING sum(number_of_loans) IS NOT NULL),
t AS (SELECT country, count(*)::BIGINT AS partners, sum(loans)::BIGINT AS total_loans,
             sum(loans::DOUBLE * loans::DOUBLE) AS squares FROM p GROUP BY country),
b AS (SELECT country, partner_id, loans FROM p
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY loans DESC, partner_id ASC) = 1)
SELECT t.country, partners, total_loans, b.partner_id AS top_partner_id,
       CASE WHEN total_loans > 0 THEN b.loans / total_loans END AS top_partner_share,
       CASE WHEN total_loans > 0 THEN squares / (total_loans::DOUBLE * total_loans::DOUBLE) END AS hhi
FROM t JOIN b ON t.country = b.country
"""

PARTNER_POVERTY_REACH_SQL = """
WITH m AS (
  SELECT country, region, max(MPI) AS mpi FROM poverty_regions
  WHERE MPI IS NOT NULL AND NOT isnan(MPI) AND region IS NOT NULL GROUP BY ALL)
SELECT partner_id, min(rtrim(lender_name, ' ')) AS lender_name, coalesce(sum(number_of_loans), 0)::BIGINT AS total_loans,
       coalesce(sum(number_of_loans) FILTER (mpi IS NOT NULL), 0)::BIGINT AS rated_loans,
       CASE WHEN rated_loans <> 0 THEN sum(mpi * number_of_loans) / rated_loans END AS mean_mpi
FROM partner_themes LEFT JOIN m USING (country, region) GROUP BY partner_id
"""
