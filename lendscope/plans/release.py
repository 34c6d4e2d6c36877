"""Publishing loans so that no released row can be traced to one borrower.

Country, sector, activity and month together may single out a borrower. Rows are
therefore released with these four only where enough loans share them. Other rows
lose detail step by step until enough do, and are withheld if that never happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lendscope.functions.dates import day_sql, parse_loose_date

TRAITS = ["country", "business_sector", "business_activity", "month"]
MEASURES = ["loan_amount", "funded_amount", "borrower_rating"]


def _shown(level: int) -> Column:
    """What a row released at ``level`` 2 or 3 shows of the struct column ``traits``."""
    unknown = F.lit(None).cast("string")
    traits = F.col("traits").withField("business_activity", unknown).withField("month", F.trunc("traits.month", "year"))
    return traits.withField("business_sector", unknown) if level > 2 else traits


def _levels(loans: DataFrame, k: int) -> DataFrame:
    """``traits, level, shown`` for the traits that are released, from each row's loan_id and traits.

    ``k`` loans show that a group is large enough, so of each group only so many are
    moved to other tasks. Coarser levels need no others, as they count the loans of
    smaller groups only.
    """

    def place(group: WindowSpec) -> Column:
        return F.dense_rank().over(group.orderBy(F.asc_nulls_last("loan_id")))

    def enough(group: WindowSpec) -> Column:
        return F.max(F.when(F.col("loan_id").isNotNull(), F.col("place"))).over(group) >= k

    alike = Window.partitionBy(*TRAITS)
    left = loans.withColumn("place", place(alike)).where(F.col("place") <= k).withColumn("level", F.when(enough(alike), 1))
    traits = F.struct(*TRAITS)
    left = left.where("level is null or place = 1").select("loan_id", traits.alias("traits"), "level", traits.alias("shown"))
    for level in 2, 3:
        left = left.withColumn("shown", F.when(F.col("level").isNull(), _shown(level)).otherwise(F.col("shown")))
        alike = Window.partitionBy("level", "shown")
        left = left.withColumn("place", place(alike)).withColumn("level", F.coalesce("level", F.when(enough(alike), level)))
    return left.where("level is not null").groupBy("traits").agg(F.first("level").alias("level"), F.first("shown").alias("shown"))


def public_loan_release(loans: DataFrame, k: int = 10) -> DataFrame:
    """Loan rows without names and ids, each with traits that at least ``k`` loans of its level share.

    ``month`` is the first day of the posting month. Level 1 keeps all four traits,
    level 2 has no activity and the year's first day, level 3 no sector either. A row
    is released at the first level where its group has ``k`` different loan_ids,
    counting only rows that no earlier level released. Repeated rows stay repeated.

    Rows with the same traits share their level. It is found once for all of them, and
    then joined to the rows.
    """
    month = F.trunc(parse_loose_date(F.col("posted_date")), "month").alias("month")
    rows = loans.select("loan_id", "country", "business_sector", "business_activity", month, *MEASURES)
    levels = _levels(rows.select("loan_id", *TRAITS), k)
    # Within a struct null equals null, as it must here. There can be many combinations of
    # traits, however well a file of loans compresses, so they aren't sent to every task.
    traits = F.struct(*TRAITS).alias("traits")
    return rows.select(traits, *MEASURES).join(levels.hint("merge"), "traits").select("level", "shown.*", *MEASURES)


def public_loan_release_job(loans: DataFrame, target: str, k: int = 10) -> None:
    """Write the released rows to the Parquet folder ``target``, replacing earlier output."""
    public_loan_release(loans, k).write.mode("overwrite").parquet(target)


# Reference SQL (DuckDB dialect). k1 to k3 are the traits at each level as one text.
PUBLIC_LOAN_RELEASE_SQL = f"""
WITH dated AS (SELECT *, {day_sql('posted_date')} AS day FROM loan_requests),
loans AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month, CAST(date_trunc('year', day) AS DATE) AS year,
    to_json([country, business_sector, business_activity, strftime(day, '%Y-%m')])::VARCHAR AS k1,
    to_json([country, business_sector, strftime(day, '%Y')])::VARCHAR AS k2,
    to_json([country, strftime(day, '%Y')])::VARCHAR AS k3
  FROM dated),
large1 AS (SELECT k1 FROM loans GROUP BY k1 HAVING count(DISTINCT loan_id) >= 10),
left1 AS (SELECT * FROM loans WHERE k1 NOT IN (FROM large1)),
large2 AS (SELECT k2 FROM left1 GROUP BY k2 HAVING count(DISTINCT loan_id) >= 10),
left2 AS (SELECT * FROM left1 WHERE k2 NOT IN (FROM large2)),
large3 AS (SELECT k3 FROM left2 GROUP BY k3 HAVING count(DISTINCT loan_id) >= 10)
SELECT 1 AS level, country, business_sector, business_activity, month, loan_amount, funded_amount, borrower_rating
FROM loans WHERE k1 IN (FROM large1)
UNION ALL SELECT 2, country, business_sector, NULL, year, loan_amount, funded_amount, borrower_rating
FROM left1 WHERE k2 IN (FROM large2)
UNION ALL SELECT 3, country, NULL, NULL, year, loan_amount, funded_amount, borrower_rating
FROM left2 WHERE k3 IN (FROM large3)
"""
