"""Poverty questions: which regions and countries are poorest, and how
their loan demand compares.

A region's MPI (Multidimensional Poverty Index) is higher for poorer
regions. Rows with a null or NaN index cannot be ranked and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.ranking import rank_rows, top_per_group, top_rows, usable_number
from lendscope.operators.restrict import Value, restrict
from lendscope.plans.funding import funding_by_country, funding_totals

REGION_ORDER = [("MPI", "desc"), "country", "region", "world_region"]


def usable_regions(mpi: DataFrame) -> DataFrame:
    return mpi.where(usable_number("MPI"))


def poorest_region(mpi: DataFrame) -> DataFrame:
    """The single region with the highest MPI (ties: country, region, world region)."""
    return top_rows(usable_regions(mpi), REGION_ORDER, 1).select(
        "country", "region", "world_region", "MPI"
    )


def poorest_regions_top_k(mpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` poorest regions, ranked 1..k."""
    top = rank_rows(top_rows(usable_regions(mpi), REGION_ORDER, k), REGION_ORDER, "poverty_rank")
    return top.select(
        F.col("poverty_rank").cast("int"), "country", "region", "world_region", "MPI"
    )


def poorest_country(mpi: DataFrame) -> DataFrame:
    """One-row frame holding the country of the poorest region."""
    return poorest_region(mpi).select("country")


def poorest_country_funding(loans: DataFrame, mpi: DataFrame, country: Value | None = None) -> DataFrame:
    """Loan count, requested, funded and pending money in the poorest region's country.

    The country is that of the single poorest region, not the country with
    the highest average. Pending money is total requested minus total funded.
    """
    target = poorest_country(mpi) if country is None else country
    return funding_totals(restrict(loans, "country", target), ["country"])


def poorest_region_per_country(mpi: DataFrame) -> DataFrame:
    """Each country's poorest region, and its rank among the countries of its world region.

    The rank is 1 + the number of other countries in the same world region
    whose chosen region is poorer (a standard competition rank).
    """
    best = top_per_group(
        usable_regions(mpi),
        ["country"],
        [("MPI", "desc"), "region", "world_region"],
        ["region", "world_region", "MPI"],
    )
    by_world_region = Window.partitionBy("world_region").orderBy(F.col("MPI").desc())
    return best.select(
        "country",
        "region",
        "world_region",
        "MPI",
        F.when(F.col("world_region").isNotNull(), F.rank().over(by_world_region))
        .cast("int")
        .alias("rank_in_world_region"),
    )


def poverty_vs_pending_funding(mpi: DataFrame, loans: DataFrame) -> DataFrame:
    """Each country's worst and mean MPI beside its loan demand and pending money."""
    poverty = usable_regions(mpi).groupBy("country").agg(
        F.max("MPI").alias("max_mpi"), F.avg("MPI").alias("mean_mpi")
    )
    demand = funding_by_country(loans).select(
        "country", "loan_count", "total_loan_amount", "pending_amount"
    )
    joined = poverty.join(demand, on="country", how="left")
    return joined.select(
        "country",
        "max_mpi",
        "mean_mpi",
        F.coalesce(F.col("loan_count"), F.lit(0).cast("long")).alias("loan_count"),
        "total_loan_amount",
        "pending_amount",
    )


def country_world_region(mpi: DataFrame) -> DataFrame:
    """Each country's world region: the smallest one named in its poverty rows."""
    return (
        mpi.where(F.col("world_region").isNotNull())
        .groupBy("country")
        .agg(F.min("world_region").alias("world_region"))
    )


def funding_by_world_region(loans: DataFrame, mpi: DataFrame) -> DataFrame:
    """Loan counts and money rolled up from countries to world regions.

    Loans are first reduced to one row per country, so the join with the
    country-to-world-region map handles countries, not loans.
    """
    per_country = funding_totals(loans.where(F.col("country").isNotNull()), ["country"])
    mapped = per_country.join(country_world_region(mpi), on="country", how="left")
    agg = mapped.groupBy("world_region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("total_loan_amount").alias("total_loan_amount"),
        F.sum("total_funded_amount").alias("total_funded_amount"),
    )
    return agg.select(
        "world_region",
        "countries",
        "loan_count",
        "total_loan_amount",
        (F.col("total_loan_amount") - F.col("total_funded_amount")).alias("pending_amount"),
    )


# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.

USABLE_REGIONS_SQL = "SELECT * FROM poverty_regions WHERE MPI IS NOT NULL AND NOT isnan(MPI)"

POOREST_REGION_SQL = f"""
SELECT country, region, world_region, MPI FROM ({USABLE_REGIONS_SQL})
ORDER BY MPI DESC, country ASC NULLS LAST, region ASC NULLS LAST, world_region ASC NULLS LAST
LIMIT 1
"""

POOREST_REGIONS_TOP_10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY MPI DESC, country ASC NULLS LAST, region ASC NULLS LAST,
                                        world_region ASC NULLS LAST) AS INTEGER) AS poverty_rank,
       country, region, world_region, MPI
FROM ({USABLE_REGIONS_SQL})
QUALIFY poverty_rank <= 10
"""

POOREST_COUNTRY_FUNDING_SQL = f"""
SELECT l.country, count(*)::BIGINT AS loan_count, sum(loan_amount)::BIGINT AS total_loan_amount,
       sum(funded_amount)::BIGINT AS total_funded_amount,
       (sum(loan_amount) - sum(funded_amount))::BIGINT AS pending_amount
FROM loan_requests l JOIN ({POOREST_REGION_SQL}) p ON l.country = p.country
GROUP BY l.country
"""

POOREST_REGION_PER_COUNTRY_SQL = f"""
WITH best AS (
  SELECT country, region, world_region, MPI,
         row_number() OVER (PARTITION BY country ORDER BY MPI DESC, region ASC NULLS LAST,
                            world_region ASC NULLS LAST) AS rn
  FROM ({USABLE_REGIONS_SQL}))
SELECT country, region, world_region, MPI,
       CASE WHEN world_region IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY world_region ORDER BY MPI DESC) AS INTEGER) END
         AS rank_in_world_region
FROM best WHERE rn = 1
"""

POVERTY_VS_PENDING_FUNDING_SQL = f"""
WITH p AS (SELECT country, max(MPI) AS max_mpi, avg(MPI) AS mean_mpi
           FROM ({USABLE_REGIONS_SQL}) GROUP BY country),
     f AS (SELECT country, count(*) AS loan_count, sum(loan_amount) AS tl, sum(funded_amount) AS tf
           FROM loan_requests WHERE country IS NOT NULL GROUP BY country)
SELECT p.country, max_mpi, mean_mpi, coalesce(f.loan_count, 0)::BIGINT AS loan_count,
       f.tl::BIGINT AS total_loan_amount, (f.tl - f.tf)::BIGINT AS pending_amount
FROM p LEFT JOIN f ON p.country = f.country
"""

FUNDING_BY_WORLD_REGION_SQL = """
WITH w AS (SELECT country, min(world_region) AS world_region FROM poverty_regions
           WHERE world_region IS NOT NULL GROUP BY country)
SELECT w.world_region, count(DISTINCT l.country)::BIGINT AS countries, count(*)::BIGINT AS loan_count,
       sum(loan_amount)::BIGINT AS total_loan_amount,
       (sum(loan_amount) - sum(funded_amount))::BIGINT AS pending_amount
FROM loan_requests l LEFT JOIN w ON l.country = w.country
WHERE l.country IS NOT NULL
GROUP BY w.world_region
"""
