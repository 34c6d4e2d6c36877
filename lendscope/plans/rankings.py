"""Demand and rating rankings over loan rows.

Sectors and countries are compared exactly as stored: 'food' and 'Food '
are separate sectors. Every row counts, repeated rows included. Each
ranking first aggregates (with map-side partial aggregation, so a country
holding a large share of the rows costs no more than any other), then
orders the small aggregated frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import rank_rows, top_per_group, top_rows, usable_number
from lendscope.operators.restrict import Value, restrict

DEMAND_ORDER = [("loan_count", "desc"), "business_sector"]


def sector_counts(loans: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Loan rows per non-null sector (and per ``keys``)."""
    rows = loans.where(F.col("business_sector").isNotNull())
    return rows.groupBy(*keys, "business_sector").agg(F.count(F.lit(1)).alias("loan_count"))


def top_sector(loans: DataFrame) -> DataFrame:
    """The sector with the most loan rows (ties: smallest name)."""
    return top_rows(sector_counts(loans), DEMAND_ORDER, 1)


def sector_loan_counts(loans: DataFrame) -> DataFrame:
    """Every sector with its loan rows and its demand rank (1 = most rows)."""
    ranked = rank_rows(sector_counts(loans), DEMAND_ORDER, "demand_rank")
    return ranked.select("business_sector", "loan_count", F.col("demand_rank").cast("int"))


def country_top_sector(loans: DataFrame, country: Value) -> DataFrame:
    """In one country, the sector with the most loan rows."""
    counts = sector_counts(restrict(loans, "country", country), ("country",))
    return top_rows(counts, DEMAND_ORDER, 1).select("country", "business_sector", "loan_count")


def top_sector_per_country(loans: DataFrame) -> DataFrame:
    """For every country, its sector with the most loan rows."""
    counts = sector_counts(loans.where(F.col("country").isNotNull()), ("country",))
    return top_per_group(counts, ["country"], DEMAND_ORDER, ["business_sector", "loan_count"])


def rating_stats(loans: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: rows, rated rows and the mean rating."""
    return (
        loans.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.count("borrower_rating").alias("rated_count"),
            F.avg("borrower_rating").alias("avg_rating"),
        )
    )


def lowest_rated_sector(loans: DataFrame) -> DataFrame:
    """The sector with the lowest mean borrower rating (unrounded)."""
    stats = rating_stats(loans, "business_sector").where(usable_number("avg_rating"))
    return top_rows(stats, ["avg_rating", "business_sector"], 1).select(
        "business_sector", "avg_rating"
    )


def sector_rating_summary(loans: DataFrame) -> DataFrame:
    """Every sector with counts, mean rating and rank (1 = lowest mean)."""
    stats = rating_stats(loans, "business_sector")
    ranked = rank_rows(
        stats, ["avg_rating", "business_sector"], "rating_rank", where=usable_number("avg_rating")
    )
    return ranked.select(
        "business_sector", "loan_count", "rated_count", "avg_rating", F.col("rating_rank").cast("int")
    )


def top_rated_countries(loans: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the highest mean rating, with their loan counts.

    Unrated loans still count toward ``loan_count``; no minimum sample applies.
    """
    stats = (
        loans.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.avg("borrower_rating").alias("avg_rating"), F.count("loan_id").alias("loan_count"))
        .where(usable_number("avg_rating"))
    )
    return top_rows(stats, [("avg_rating", "desc"), "country"], k)


def top_rated_country_loans(loans: DataFrame, k: int = 3, pick: str = "fewest") -> DataFrame:
    """Of the ``k`` best-rated countries, the one with the fewest (or most) loans."""
    if pick not in ("fewest", "most"):
        raise ValueError("pick must be 'fewest' or 'most'")
    order = ["loan_count", "country"] if pick == "fewest" else [("loan_count", "desc"), "country"]
    return top_rows(top_rated_countries(loans, k), order, 1).select("country", "loan_count")


def country_rating_ranking(loans: DataFrame) -> DataFrame:
    """Every country with its mean rating, loan rows and rank (1 = highest mean)."""
    stats = rating_stats(loans, "country")
    ranked = rank_rows(
        stats, [("avg_rating", "desc"), "country"], "rating_rank", where=usable_number("avg_rating")
    )
    return ranked.select("country", "avg_rating", "loan_count", F.col("rating_rank").cast("int"))


def rating_rollup_country_sector(loans: DataFrame) -> DataFrame:
    """Mean rating and rows per (country, sector), per country, and overall.

    ``rollup`` keeps a real null country or sector apart from a subtotal row:
    the grouping id, not the null, says which level a row belongs to.
    """
    agg = loans.rollup("country", "business_sector").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("loan_count"),
        F.avg("borrower_rating").alias("avg_rating"),
    )
    level = (
        F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 1, "country").otherwise("all")
    )
    return agg.select(
        level.alias("level"), "country", "business_sector", "loan_count", "avg_rating"
    )


def sector_money_needed_by_country(loans: DataFrame) -> DataFrame:
    """For every country, the sector with the most money still pending.

    Pending is requested minus funded, with missing sums counted as 0.
    """
    rows = loans.where(F.col("country").isNotNull() & F.col("business_sector").isNotNull())
    agg = rows.groupBy("country", "business_sector").agg(
        (
            F.coalesce(F.sum(F.col("loan_amount").cast("long")), F.lit(0))
            - F.coalesce(F.sum(F.col("funded_amount").cast("long")), F.lit(0))
        ).alias("pending_amount"),
        F.count(F.lit(1)).alias("loan_count"),
    )
    return top_per_group(
        agg, ["country"], [("pending_amount", "desc"), "business_sector"],
        ["business_sector", "pending_amount", "loan_count"],
    )


# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.

SECTOR_COUNTS_SQL = """
SELECT business_sector, count(*)::BIGINT AS loan_count FROM loan_requests
WHERE business_sector IS NOT NULL GROUP BY business_sector
"""

TOP_SECTOR_SQL = f"""
SELECT business_sector, loan_count FROM ({SECTOR_COUNTS_SQL})
ORDER BY loan_count DESC, business_sector ASC LIMIT 1
"""

SECTOR_LOAN_COUNTS_SQL = f"""
SELECT business_sector, loan_count,
       CAST(row_number() OVER (ORDER BY loan_count DESC, business_sector ASC) AS INTEGER) AS demand_rank
FROM ({SECTOR_COUNTS_SQL})
"""

POOREST_COUNTRY_SQL = """
SELECT country FROM poverty_regions WHERE MPI IS NOT NULL AND NOT isnan(MPI)
ORDER BY MPI DESC, country ASC NULLS LAST, region ASC NULLS LAST, world_region ASC NULLS LAST LIMIT 1
"""

COUNTRY_TOP_SECTOR_SQL = f"""
SELECT l.country, business_sector, count(*)::BIGINT AS loan_count
FROM loan_requests l JOIN ({POOREST_COUNTRY_SQL}) c ON l.country = c.country
WHERE business_sector IS NOT NULL
GROUP BY l.country, business_sector
ORDER BY loan_count DESC, business_sector ASC LIMIT 1
"""

TOP_SECTOR_PER_COUNTRY_SQL = """
SELECT country, business_sector, count(*)::BIGINT AS loan_count
FROM loan_requests WHERE country IS NOT NULL AND business_sector IS NOT NULL
GROUP BY country, business_sector
QUALIFY row_number() OVER (PARTITION BY country ORDER BY loan_count DESC, business_sector ASC) = 1
"""

RATING_STATS_SQL = """
SELECT {key}, count(*)::BIGINT AS loan_count, count(borrower_rating)::BIGINT AS rated_count,
       avg(borrower_rating) AS avg_rating
FROM loan_requests WHERE {key} IS NOT NULL GROUP BY {key}
"""

LOWEST_RATED_SECTOR_SQL = f"""
SELECT business_sector, avg_rating FROM ({RATING_STATS_SQL.format(key="business_sector")})
WHERE avg_rating IS NOT NULL ORDER BY avg_rating ASC, business_sector ASC LIMIT 1
"""

SECTOR_RATING_SUMMARY_SQL = f"""
SELECT business_sector, loan_count, rated_count, avg_rating,
       CASE WHEN avg_rating IS NOT NULL THEN CAST(row_number() OVER (
         ORDER BY avg_rating IS NULL, avg_rating ASC, business_sector ASC) AS INTEGER) END AS rating_rank
FROM ({RATING_STATS_SQL.format(key="business_sector")})
"""

TOP_RATED_COUNTRIES_SQL = """
SELECT country, avg(borrower_rating) AS avg_rating, count(loan_id)::BIGINT AS loan_count
FROM loan_requests WHERE country IS NOT NULL GROUP BY country
HAVING avg(borrower_rating) IS NOT NULL
ORDER BY avg_rating DESC, country ASC LIMIT 3
"""

TOP_RATED_COUNTRY_LOANS_SQL = f"""
SELECT country, loan_count FROM ({TOP_RATED_COUNTRIES_SQL}) ORDER BY loan_count ASC, country ASC LIMIT 1
"""

TOP_RATED_COUNTRY_MOST_LOANS_SQL = f"""
SELECT country, loan_count FROM ({TOP_RATED_COUNTRIES_SQL}) ORDER BY loan_count DESC, country ASC LIMIT 1
"""

COUNTRY_RATING_RANKING_SQL = f"""
SELECT country, avg_rating, loan_count,
       CASE WHEN avg_rating IS NOT NULL THEN CAST(row_number() OVER (
         ORDER BY avg_rating IS NULL, avg_rating DESC, country ASC) AS INTEGER) END AS rating_rank
FROM ({RATING_STATS_SQL.format(key="country")})
"""

RATING_ROLLUP_COUNTRY_SECTOR_SQL = """
SELECT CASE grouping(country, business_sector) WHEN 0 THEN 'pair' WHEN 1 THEN 'country' ELSE 'all' END
         AS level,
       country, business_sector, count(*)::BIGINT AS loan_count, avg(borrower_rating) AS avg_rating
FROM loan_requests GROUP BY ROLLUP (country, business_sector)
"""

SECTOR_MONEY_NEEDED_BY_COUNTRY_SQL = """
SELECT country, business_sector,
       (coalesce(sum(loan_amount), 0) - coalesce(sum(funded_amount), 0))::BIGINT AS pending_amount,
       count(*)::BIGINT AS loan_count
FROM loan_requests WHERE country IS NOT NULL AND business_sector IS NOT NULL
GROUP BY country, business_sector
QUALIFY row_number() OVER (PARTITION BY country ORDER BY pending_amount DESC, business_sector ASC) = 1
"""
