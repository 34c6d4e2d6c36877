"""The nine questions answered in one run, one row of text per question.

The loan, partner and poverty tables are registered as SQL views
(``loan_requests``, ``partner_themes``, ``poverty_regions``) so analysts can
query the same inputs ad hoc; the answers are built from those views. Each
answer is built once and reused by the questions that depend on it
(question 2 reuses question 1's country, 4 reuses 3's lenders, 6 reuses 5's
sector), and the loan table is aggregated once per (country, sector) for
all questions that only need counts and sums, so the whole report is one
plan that reads the loan table twice (that aggregate, and the ordered
top-1 of question 7).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.ranking import top_rows, usable_number
from lendscope.operators.restrict import restrict
from lendscope.plans import funding, matching, poverty, rankings
from lendscope.sources.csv_files import register_views


def two_decimals(column: str) -> Column:
    """At most two decimals, half-even, trailing zeros and point dropped (2.0 -> 2, 2.125 -> 2.12)."""
    return F.expr(f"format_number(`{column}`, '#.##')")


def _fmt(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("unknown"))


def _answer(question: int, result: DataFrame, text: Column, empty: str) -> DataFrame:
    """One row (question, answer) from a result of at most one row."""
    one = result.agg(F.first(text, ignorenulls=True).alias("_text"))
    return one.select(
        F.lit(question).cast("int").alias("question"),
        F.coalesce(F.col("_text"), F.lit(empty)).alias("answer"),
    )


def loan_summary(loans: DataFrame) -> DataFrame:
    """One row per (country, sector) with the counts and sums most questions need.

    Aggregating once lets questions 2, 3, 4, 5, 8 and 9 share a single pass
    over the loan table; Spark reuses this aggregate wherever it appears.
    """
    return loans.groupBy("country", "business_sector").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("loan_id").alias("ids"),
        F.count("borrower_rating").alias("rated"),
        F.sum("borrower_rating").alias("rating_sum"),
        F.sum(F.col("loan_amount").cast("long")).alias("requested"),
        F.sum(F.col("funded_amount").cast("long")).alias("funded"),
    )


def nine_question_report(spark: SparkSession, loans: DataFrame, partners: DataFrame, mpi: DataFrame) -> DataFrame:
    """Answer the nine questions; columns ``question`` (1-9) and ``answer``.

    The answers are computed at once, while the (country, sector) aggregate that
    they share is cached, so a later report sees later data.
    """
    register_views(spark, loans, partners, mpi)
    loans, partners, mpi = (
        spark.table("loan_requests"),
        spark.table("partner_themes"),
        spark.table("poverty_regions"),
    )

    q1 = poverty.poorest_region(mpi)
    country = q1.select("country")
    # Persisted so every branch reads the same aggregate: without it, column
    # pruning gives each branch its own narrower copy of the scan. It holds
    # one row per (country, sector), so it stays small at any scale.
    summary = loan_summary(loans).persist(StorageLevel.MEMORY_AND_DISK)
    in_country = restrict(summary, "country", country)
    q2 = in_country.groupBy("country").agg(
        F.sum("rows").alias("loan_count"),
        F.sum("requested").alias("total_loan_amount"),
        (F.sum("requested") - F.sum("funded")).alias("pending_amount"),
    )
    top_here = top_rows(
        in_country.where(F.col("business_sector").isNotNull()).select(
            "country", "business_sector", F.col("rows").alias("loan_count")
        ),
        rankings.DEMAND_ORDER,
        1,
    )
    q3 = matching.recommend_for(partners, top_here)
    q4 = matching.most_likely_for(partners, q3, top_here.select("business_sector"))
    by_sector = summary.where(F.col("business_sector").isNotNull()).groupBy("business_sector").agg(
        F.sum("rows").alias("loan_count"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
    )
    q5 = top_rows(by_sector.select("business_sector", "loan_count"), rankings.DEMAND_ORDER, 1)
    q6 = matching.specialist_count_for(partners, q5)
    q7 = funding.closest_to_funded(loans)
    q8 = top_rows(by_sector.where(usable_number("avg_rating")), ["avg_rating", "business_sector"], 1)
    by_country = summary.where(F.col("country").isNotNull()).groupBy("country").agg(
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"), F.sum("ids").alias("loan_count")
    )
    best_rated = top_rows(by_country.where(usable_number("avg_rating")), [("avg_rating", "desc"), "country"], 3)
    q9 = top_rows(best_rated, ["loan_count", "country"], 1)

    a1 = _answer(
        1,
        q1,
        F.format_string(
            "Poorest region: country %s, region %s, world region %s, MPI %s",
            _fmt(F.col("country")), _fmt(F.col("region")), _fmt(F.col("world_region")), _fmt(F.col("MPI")),
        ),
        "No region has a usable poverty index.",
    )
    a2 = _answer(
        2,
        q2,
        F.format_string(
            "%s: %s loans, %s requested in total, %s still pending funding",
            _fmt(F.col("country")), _fmt(F.col("loan_count")), _fmt(F.col("total_loan_amount")),
            _fmt(F.col("pending_amount")),
        ),
        "The poorest region's country has no loans.",
    )
    lenders = q3.agg(
        F.max(F.when(F.col("scope") == "local", F.col("lender_name"))).alias("local"),
        F.max(F.when(F.col("scope") == "global", F.col("lender_name"))).alias("global"),
        F.count(F.lit(1)).alias("n"),
    )
    a3 = lenders.select(
        F.lit(3).cast("int").alias("question"),
        F.when(
            F.col("n") > 0,
            F.format_string(
                "Best lender in the country: %s; best lender anywhere: %s",
                F.coalesce(F.col("local"), F.lit("none")),
                F.coalesce(F.col("global"), F.lit("none")),
            ),
        )
        .otherwise(F.lit("No lender matches the top sector."))
        .alias("answer"),
    )
    a4 = _answer(
        4,
        q4,
        F.format_string(
            "Lender most likely to fund: %s, with %s loans for %s",
            _fmt(F.col("lender_name")), _fmt(F.col("number_of_loans")), _fmt(F.col("loan_theme_type")),
        ),
        "No recommended lender has loans for the theme.",
    )
    a5 = _answer(
        5,
        q5,
        F.format_string("Sector with the most loan requests: %s", _fmt(F.col("business_sector"))),
        "No loan has a sector.",
    )
    a6 = _answer(
        6,
        q6,
        F.format_string(
            "Partners specialising in the %s sector: %s",
            _fmt(F.col("business_sector")), _fmt(F.col("lender_count")),
        ),
        "No sector to count partners for.",
    )
    a7 = _answer(
        7,
        q7,
        F.format_string(
            "Closest to funded: loan %s, borrower %s, loan amount %s, funded %s, amount needed %s, "
            "rating %s%%, country %s, sector %s",
            _fmt(F.col("loan_id")), _fmt(F.col("borrower_name")), _fmt(F.col("loan_amount")),
            _fmt(F.col("funded_amount")), _fmt(F.col("amount_needed")), _fmt(F.col("rating_pct")),
            _fmt(F.col("country")), _fmt(F.col("business_sector")),
        ),
        "No loan has a stored funding gap.",
    )
    a8 = _answer(
        8,
        q8,
        F.format_string(
            "%s sector has the lowest mean borrower rating: %s",
            _fmt(F.col("business_sector")), two_decimals("avg_rating"),
        ),
        "No sector has a rated loan.",
    )
    a9 = _answer(
        9,
        q9,
        F.format_string(
            "%s, among the three best-rated countries, has the fewest loans: %s",
            _fmt(F.col("country")), _fmt(F.col("loan_count")),
        ),
        "No country has a rated loan.",
    )
    out = a1
    for part in (a2, a3, a4, a5, a6, a7, a8, a9):
        out = out.unionByName(part)
    try:
        answers = out.collect()  # nine rows
    finally:
        summary.unpersist()
    return spark.createDataFrame(answers, out.schema)
