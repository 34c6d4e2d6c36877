"""Matching lending partners to the sectors where loans are in demand.

Partner rows are ranked one by one on ``number_of_loans`` (never totalled
per lender), ties going to the smallest ``lender_name``. Themes match loan
sectors by exact equality, except for specialist counts, which use a
literal, case-sensitive substring ('Rural Food' counts for Food, 'food'
does not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import top_per_group, top_rows
from lendscope.operators.restrict import Value, restrict, restrict_pair
from lendscope.operators.substring_join import contains_pairs
from lendscope.plans.poverty import poorest_country
from lendscope.plans.rankings import country_top_sector, top_sector, top_sector_per_country

LENDER_ORDER = [("number_of_loans", "desc"), "lender_name"]
LENDER_COLUMNS = ["lender_name", "loan_theme_type", "number_of_loans"]


def _ranked_partner_rows(partners: DataFrame) -> DataFrame:
    return partners.where(F.col("number_of_loans").isNotNull())


def top_local_lender(partners: DataFrame, theme: Value, country: Value) -> DataFrame:
    """The partner row with the most loans for ``theme`` inside ``country``."""
    rows = restrict(restrict(_ranked_partner_rows(partners), "country", country), "loan_theme_type", theme)
    return top_rows(rows, LENDER_ORDER, 1).select(*LENDER_COLUMNS)


def top_global_lender(partners: DataFrame, theme: Value) -> DataFrame:
    """The partner row with the most loans for ``theme`` in any country."""
    rows = restrict(_ranked_partner_rows(partners), "loan_theme_type", theme)
    return top_rows(rows, LENDER_ORDER, 1).select(*LENDER_COLUMNS)


def default_country(mpi: DataFrame, country: Value | None) -> Value:
    return poorest_country(mpi) if country is None else country


def recommend_for(partners: DataFrame, top: DataFrame) -> DataFrame:
    """Local and global recommendation for a one-row (country, business_sector) frame."""
    local_rows = restrict_pair(
        _ranked_partner_rows(partners), ("country", "loan_theme_type"), top.select("country", "business_sector")
    )
    local = top_rows(local_rows, LENDER_ORDER, 1).select(*LENDER_COLUMNS)
    global_ = top_global_lender(partners, top.select(F.col("business_sector").alias("loan_theme_type")))
    return local.select(F.lit("local").alias("scope"), *LENDER_COLUMNS).unionByName(
        global_.select(F.lit("global").alias("scope"), *LENDER_COLUMNS)
    )


def recommend_lenders(
    partners: DataFrame, loans: DataFrame, mpi: DataFrame, country: Value | None = None
) -> DataFrame:
    """Two recommendations for a country's top sector: the best local row and the best global row.

    The country defaults to that of the poorest region; the theme is the
    country's sector with the most loan rows. Either row may be missing, and
    both may name the same lender.
    """
    return recommend_for(partners, country_top_sector(loans, default_country(mpi, country)))


def most_likely_for(partners: DataFrame, recs: DataFrame, theme: Value, include_global: bool = False) -> DataFrame:
    """Among the recommended lenders' rows for ``theme``, anywhere, the one with the most loans."""
    if not include_global:
        recs = recs.where(F.col("scope") == "local")
    names = recs.select("lender_name")
    rows = restrict(restrict(_ranked_partner_rows(partners), "lender_name", names), "loan_theme_type", theme)
    return top_rows(rows, LENDER_ORDER, 1).select(*LENDER_COLUMNS)


def most_likely_lender(
    partners: DataFrame,
    loans: DataFrame,
    mpi: DataFrame,
    country: Value | None = None,
    theme: Value | None = None,
    include_global: bool = False,
) -> DataFrame:
    """Among the recommended lender's rows for a theme, anywhere, the one with the most loans.

    By default only the local recommendation is a candidate;
    ``include_global=True`` also admits the global one. The theme defaults
    to the country's top sector.
    """
    top = country_top_sector(loans, default_country(mpi, country))
    if theme is None:
        theme = top.select("business_sector")
    return most_likely_for(partners, recommend_for(partners, top), theme, include_global)


def specialist_count_for(partners: DataFrame, sector: DataFrame) -> DataFrame:
    """Distinct partners whose theme contains the one-row ``sector`` frame's name; 0 if none.

    One row always: with no sector, the sector is null and the count 0.
    """
    sector = sector.select("business_sector")
    matched = partners.where(F.col("partner_id").isNotNull()).join(
        F.broadcast(sector), F.col("loan_theme_type").contains(F.col("business_sector"))
    )
    counted = matched.agg(F.count_distinct("partner_id").alias("lender_count"))
    keyed = sector.select(F.lit(1).alias("_one"), "business_sector")
    return counted.select(F.lit(1).alias("_one"), "lender_count").join(
        F.broadcast(keyed), on="_one", how="left"
    ).select("business_sector", "lender_count")


def sector_specialist_count(partners: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct partners whose theme contains the top sector's name; 0 if none."""
    return specialist_count_for(partners, top_sector(loans))


def specialist_matches(partners: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct (business_sector, partner_id) pairs whose theme contains the sector."""
    sectors = loans.select("business_sector").where(F.col("business_sector").isNotNull())
    themes = partners.select("partner_id", "loan_theme_type").where(
        F.col("partner_id").isNotNull() & F.col("loan_theme_type").isNotNull()
    )
    pairs = contains_pairs(themes, "loan_theme_type", sectors, "business_sector")
    return themes.distinct().join(pairs, on="loan_theme_type").select("business_sector", "partner_id")


def specialist_counts_by_sector(partners: DataFrame, loans: DataFrame) -> DataFrame:
    """For every loan sector, distinct partners whose theme contains it (0 if none)."""
    sectors = loans.select("business_sector").where(F.col("business_sector").isNotNull()).distinct()
    counts = specialist_matches(partners, loans).groupBy("business_sector").agg(
        F.count_distinct("partner_id").alias("lender_count")
    )
    return sectors.join(counts, on="business_sector", how="left").select(
        "business_sector", F.coalesce(F.col("lender_count"), F.lit(0).cast("long")).alias("lender_count")
    )


def top_lender_per_country_theme(partners: DataFrame) -> DataFrame:
    """For every (country, theme), the partner row with the most loans."""
    rows = _ranked_partner_rows(partners).where(
        F.col("country").isNotNull() & F.col("loan_theme_type").isNotNull()
    )
    return top_per_group(
        rows, ["country", "loan_theme_type"], LENDER_ORDER, ["lender_name", "number_of_loans"]
    )


def lender_recommendations_by_country(partners: DataFrame, loans: DataFrame) -> DataFrame:
    """The local and global recommendation for every country, using its own top sector.

    Best rows are found once per (country, theme) and once per theme with
    partial aggregation, then joined to each country's top sector; no
    per-country loop runs on the driver.
    """
    wanted = top_sector_per_country(loans).select(
        "country", F.col("business_sector").alias("loan_theme_type")
    )
    local = wanted.join(top_lender_per_country_theme(partners), on=["country", "loan_theme_type"])
    best_global = top_per_group(
        _ranked_partner_rows(partners).where(F.col("loan_theme_type").isNotNull()),
        ["loan_theme_type"],
        LENDER_ORDER,
        ["lender_name", "number_of_loans"],
    )
    global_ = wanted.join(best_global, on="loan_theme_type")
    cols = ["lender_name", "loan_theme_type", "number_of_loans"]
    return local.select("country", F.lit("local").alias("scope"), *cols).unionByName(
        global_.select("country", F.lit("global").alias("scope"), *cols)
    )


def _demand_pairs(loans: DataFrame) -> DataFrame:
    rows = loans.where(F.col("country").isNotNull() & F.col("business_sector").isNotNull())
    agg = rows.groupBy("country", "business_sector").agg(
        F.count(F.lit(1)).alias("loan_count"),
        (
            F.coalesce(F.sum(F.col("loan_amount").cast("long")), F.lit(0))
            - F.coalesce(F.sum(F.col("funded_amount").cast("long")), F.lit(0))
        ).alias("pending_amount"),
    )
    return agg


def uncovered_loan_sectors(loans: DataFrame, partners: DataFrame) -> DataFrame:
    """(country, sector) pairs with loans but no partner row for that theme in that country."""
    covered = (
        partners.where(F.col("country").isNotNull() & F.col("loan_theme_type").isNotNull())
        .select("country", F.col("loan_theme_type").alias("business_sector"))
        .distinct()
    )
    return _demand_pairs(loans).join(covered, on=["country", "business_sector"], how="left_anti")


def sector_lender_match_by_country(loans: DataFrame, partners: DataFrame) -> DataFrame:
    """Loan demand per (country, sector) beside the partners serving that theme there."""
    supply = (
        partners.where(F.col("country").isNotNull() & F.col("loan_theme_type").isNotNull())
        .groupBy("country", F.col("loan_theme_type").alias("business_sector"))
        .agg(
            F.count_distinct("partner_id").alias("partners"),
            F.sum(F.col("number_of_loans").cast("long")).alias("partner_loans"),
        )
    )
    joined = _demand_pairs(loans).join(supply, on=["country", "business_sector"], how="left")
    return joined.select(
        "country",
        "business_sector",
        "loan_count",
        "pending_amount",
        F.coalesce(F.col("partners"), F.lit(0).cast("long")).alias("partners"),
        F.coalesce(F.col("partner_loans"), F.lit(0).cast("long")).alias("partner_loans"),
    )



# Reference SQL (DuckDB dialect) stating what each question returns; the
# tests compare the DataFrame plans above with these over the same tables.

_POOREST_TOP_SECTOR_SQL = """
WITH c AS (SELECT country FROM poverty_regions WHERE MPI IS NOT NULL AND NOT isnan(MPI)
           ORDER BY MPI DESC, country ASC NULLS LAST, region ASC NULLS LAST,
                    world_region ASC NULLS LAST LIMIT 1),
t AS (SELECT l.country, business_sector FROM loan_requests l JOIN c ON l.country = c.country
      WHERE business_sector IS NOT NULL GROUP BY l.country, business_sector
      ORDER BY count(*) DESC, business_sector ASC LIMIT 1),
loc AS (SELECT lender_name, loan_theme_type, number_of_loans FROM partner_themes p
        JOIN t ON p.country = t.country AND p.loan_theme_type = t.business_sector
        WHERE number_of_loans IS NOT NULL
        ORDER BY number_of_loans DESC, lender_name ASC NULLS LAST LIMIT 1),
glo AS (SELECT lender_name, loan_theme_type, number_of_loans FROM partner_themes p
        JOIN t ON p.loan_theme_type = t.business_sector
        WHERE number_of_loans IS NOT NULL
        ORDER BY number_of_loans DESC, lender_name ASC NULLS LAST LIMIT 1)
"""

TOP_LOCAL_LENDER_SQL = _POOREST_TOP_SECTOR_SQL + "SELECT * FROM loc"

TOP_GLOBAL_LENDER_SQL = _POOREST_TOP_SECTOR_SQL + "SELECT * FROM glo"

RECOMMEND_LENDERS_SQL = (
    _POOREST_TOP_SECTOR_SQL
    + "SELECT 'local' AS scope, * FROM loc UNION ALL SELECT 'global' AS scope, * FROM glo"
)

_MOST_LIKELY_SQL = """
SELECT lender_name, loan_theme_type, number_of_loans FROM partner_themes
WHERE lender_name IN (SELECT lender_name FROM {candidates})
  AND loan_theme_type = (SELECT business_sector FROM t) AND number_of_loans IS NOT NULL
ORDER BY number_of_loans DESC, lender_name ASC LIMIT 1
"""

MOST_LIKELY_LENDER_SQL = _POOREST_TOP_SECTOR_SQL + _MOST_LIKELY_SQL.format(candidates="loc")

MOST_LIKELY_LENDER_EITHER_SQL = _POOREST_TOP_SECTOR_SQL + _MOST_LIKELY_SQL.format(
    candidates="(SELECT lender_name FROM loc UNION ALL SELECT lender_name FROM glo)"
)

SECTOR_SPECIALIST_COUNT_SQL = """
WITH s AS (SELECT business_sector FROM loan_requests WHERE business_sector IS NOT NULL
           GROUP BY business_sector ORDER BY count(*) DESC, business_sector ASC LIMIT 1)
SELECT (SELECT business_sector FROM s) AS business_sector,
       (SELECT count(DISTINCT partner_id) FROM partner_themes p, s
        WHERE contains(p.loan_theme_type, s.business_sector))::BIGINT AS lender_count
"""

SPECIALIST_COUNTS_BY_SECTOR_SQL = """
WITH s AS (SELECT DISTINCT business_sector FROM loan_requests WHERE business_sector IS NOT NULL)
SELECT s.business_sector, count(DISTINCT p.partner_id)::BIGINT AS lender_count
FROM s LEFT JOIN partner_themes p ON contains(p.loan_theme_type, s.business_sector)
GROUP BY s.business_sector
"""

TOP_LENDER_PER_COUNTRY_THEME_SQL = """
SELECT country, loan_theme_type, lender_name, number_of_loans FROM partner_themes
WHERE country IS NOT NULL AND loan_theme_type IS NOT NULL AND number_of_loans IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, loan_theme_type
                           ORDER BY number_of_loans DESC, lender_name ASC NULLS LAST) = 1
"""

LENDER_RECOMMENDATIONS_BY_COUNTRY_SQL = """
WITH t AS (
  SELECT country, business_sector FROM loan_requests
  WHERE country IS NOT NULL AND business_sector IS NOT NULL
  GROUP BY country, business_sector
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, business_sector ASC) = 1),
ranked AS (SELECT * FROM partner_themes WHERE number_of_loans IS NOT NULL),
loc AS (SELECT t.country, p.lender_name, p.loan_theme_type, p.number_of_loans
        FROM t JOIN ranked p ON p.country = t.country AND p.loan_theme_type = t.business_sector
        QUALIFY row_number() OVER (PARTITION BY t.country
                                   ORDER BY p.number_of_loans DESC, p.lender_name ASC NULLS LAST) = 1),
glo AS (SELECT t.country, p.lender_name, p.loan_theme_type, p.number_of_loans
        FROM t JOIN ranked p ON p.loan_theme_type = t.business_sector
        QUALIFY row_number() OVER (PARTITION BY t.country
                                   ORDER BY p.number_of_loans DESC, p.lender_name ASC NULLS LAST) = 1)
SELECT country, 'local' AS scope, lender_name, loan_theme_type, number_of_loans FROM loc
UNION ALL
SELECT country, 'global' AS scope, lender_name, loan_theme_type, number_of_loans FROM glo
"""

_DEMAND_PAIRS_SQL = """
SELECT country, business_sector, count(*)::BIGINT AS loan_count,
       (coalesce(sum(loan_amount), 0) - coalesce(sum(funded_amount), 0))::BIGINT AS pending_amount
FROM loan_requests WHERE country IS NOT NULL AND business_sector IS NOT NULL
GROUP BY country, business_sector
"""

UNCOVERED_LOAN_SECTORS_SQL = f"""
SELECT d.* FROM ({_DEMAND_PAIRS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM partner_themes p
                  WHERE p.country = d.country AND p.loan_theme_type = d.business_sector)
"""

SECTOR_LENDER_MATCH_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT country, loan_theme_type, count(DISTINCT partner_id) AS partners,
                  sum(number_of_loans) AS partner_loans
           FROM partner_themes GROUP BY country, loan_theme_type)
SELECT d.country, d.business_sector, d.loan_count, d.pending_amount,
       coalesce(s.partners, 0)::BIGINT AS partners, coalesce(s.partner_loans, 0)::BIGINT AS partner_loans
FROM ({_DEMAND_PAIRS_SQL}) d
LEFT JOIN s ON s.country = d.country AND s.loan_theme_type = d.business_sector
"""
