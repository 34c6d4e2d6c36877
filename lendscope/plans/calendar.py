"""Loan volume and deadlines over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import day_sql, parse_loose_date


def monthly_loan_volume(loans: DataFrame) -> DataFrame:
    """Loans posted per calendar month, with money requested and funded.

    Unreadable posting dates fall into one row with a null month.
    """
    month = F.trunc(parse_loose_date(F.col("posted_date")), "month").alias("month")
    return loans.groupBy(month).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("loan_amount").cast("long")).alias("total_loan_amount"),
        F.sum(F.col("funded_amount").cast("long")).alias("total_funded_amount"),
    )


def sector_funding_speed(loans: DataFrame) -> DataFrame:
    """Per sector and posting month, the median number of days from posting to planned expiry.

    Rows without a sector or with an unreadable date are left out. The median is
    exact: Spark keeps a count for each number of days, which partial aggregation
    merges, so a large sector isn't sorted anywhere.
    """
    posted, expires = (parse_loose_date(F.col(c)) for c in ("posted_date", "planned_expiration_date"))
    given = loans.select("business_sector", posted.alias("posted"), F.date_diff(expires, posted).alias("days")).dropna()
    return given.groupBy("business_sector", F.trunc("posted", "month").alias("month")).agg(
        F.count("*").alias("loan_count"), F.median("days").alias("median_days")
    )


def unusual_posting_days(loans: DataFrame, times: float = 5) -> DataFrame:
    """Days on which far more or fewer loans were posted in a country than is usual there for that weekday.

    Every day from a country's first posting to its last counts, also those without
    any. What is usual is the median of the same weekday, and the median distance
    from it (1 at least) tells how much days differ anyway. Both withstand the very
    peaks that are looked for.
    """
    posted = loans.select("country", parse_loose_date(F.col("posted_date")).alias("day"), "loan_id").dropna(subset=["country", "day"])
    counts = posted.groupBy("country", "day").agg(F.count_distinct("loan_id").alias("loan_count"))
    calendar = counts.groupBy("country").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select("country", F.explode("days").alias("day"))
    days = calendar.join(counts, ["country", "day"], "left").select(
        "country", "day", F.weekday("day").alias("weekday"), F.coalesce("loan_count", F.lit(0)).alias("loan_count")
    )
    same = ["country", "weekday"]
    days = days.join(days.groupBy(*same).agg(F.median("loan_count").alias("expected")), same)
    off = F.abs(F.col("loan_count") - F.col("expected"))
    spread = days.groupBy(*same).agg(F.greatest(F.median(off), F.lit(1.0)).alias("spread"))
    return days.join(spread, same).where(off > times * F.col("spread")).select("country", "day", "loan_count", "expected", "spread")


# Reference SQL (DuckDB dialect) for the monthly volume.
MONTHLY_LOAN_VOLUME_SQL = r"""
WITH d AS (SELECT trim(posted_date) AS s, loan_amount, funded_amount FROM loan_requests),
p AS (
  SELECT CASE
           WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')
           WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s, '%m/%d/%Y')
         END AS ts, loan_amount, funded_amount
  FROM d)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*)::BIGINT AS loan_count,
       sum(loan_amount)::BIGINT AS total_loan_amount, sum(funded_amount)::BIGINT AS total_funded_amount
FROM p GROUP BY 1
"""

SECTOR_FUNDING_SPEED_SQL = f"""
WITH d AS (
  SELECT business_sector, {day_sql("posted_date")} AS posted, {day_sql("planned_expiration_date")} AS expires
  FROM loan_requests WHERE business_sector IS NOT NULL)
SELECT business_sector, CAST(date_trunc('month', posted) AS DATE) AS month, count(*)::BIGINT AS loan_count,
       median(expires - posted)::DOUBLE AS median_days
FROM d WHERE posted IS NOT NULL AND expires IS NOT NULL GROUP BY ALL
"""

UNUSUAL_POSTING_DAYS_SQL = f"""
WITH p AS (SELECT country, {day_sql("posted_date")} AS day, loan_id FROM loan_requests WHERE country IS NOT NULL),
c AS (SELECT country, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM p GROUP BY country),
n AS (SELECT country, day, count(DISTINCT loan_id) AS loan_count FROM c LEFT JOIN p USING (country, day) GROUP BY ALL),
e AS (SELECT *, median(loan_count) OVER (PARTITION BY country, dayofweek(day)) AS expected FROM n),
s AS (SELECT *, greatest(median(abs(loan_count - expected)) OVER (PARTITION BY country, dayofweek(day)), 1) AS spread FROM e)
SELECT country, day, loan_count, expected::DOUBLE AS expected, spread::DOUBLE AS spread
FROM s WHERE abs(loan_count - expected) > 5 * spread
"""
