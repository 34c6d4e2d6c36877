"""Loans over time: what was known of their funding on which day.

``loan_requests`` says how much money was asked for and between which days;
``loan_snapshots`` says how much had been raised at which moment. Both are moved
once, by loan_id, and a loan's snapshots are joined to its few distinct requests.
Nothing is expanded into a row for each loan and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import day_sql, parse_loose_date, utc_day


def loan_snapshot_history(snapshots: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Every loan's funded amounts in the order in which they arrived.

    ``snapshots`` (loan_id, snapshot_at, funded_amount) are the states loaded
    into the loan table, ``export_rows`` (loan_id, arrived_at, funded_amount) those
    of the export files. A state known from both, or twice from one, counts once.
    ``change`` is the difference to the state before; it is null where either
    amount is unknown.
    """
    loaded = snapshots.select("loan_id", F.col("snapshot_at").alias("arrived_at"), "funded_amount")
    entries = loaded.union(export_rows.select("loan_id", "arrived_at", "funded_amount")).where("loan_id is not null").distinct()
    in_order = Window.partitionBy("loan_id").orderBy("arrived_at", F.asc_nulls_first("funded_amount"))
    amount = F.col("funded_amount").cast("long")
    return entries.select(
        "loan_id",
        F.row_number().over(in_order).cast("long").alias("position"),
        "arrived_at",
        "funded_amount",
        (amount - F.lag(amount).over(in_order)).alias("change"),
    )


def funded_by_day(snapshots: DataFrame) -> DataFrame:
    """``loan_id, since, until, funded, first``: a loan's funding from one day on, until another one (excluded; null if it is the last).

    The last known amount of a day counts, of equally late ones the greatest. ``first``
    marks a loan's earliest amount, which has ``since`` = ``until`` if it isn't its day's last.
    """
    in_order = Window.partitionBy("loan_id").orderBy("snapshot_at", "funded_amount")
    known = snapshots.where("funded_amount is not null")
    known = known.withColumns({"next_at": F.lead("snapshot_at").over(in_order), "number": F.row_number().over(in_order)})
    since, until = utc_day(F.col("snapshot_at")).alias("since"), utc_day(F.col("next_at")).alias("until")
    states = known.select("loan_id", since, until, F.col("funded_amount").alias("funded"), (F.col("number") == 1).alias("first"))
    return states.where("first or until is null or since < until")


def funding_backlog_by_day(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Open loan requests per country and day, and the money that they still lacked as far as known on that day.

    A request is a distinct combination of loan, country, posting day, expiration
    day and amount. It is open on the days from posting to expiration on which less
    than the amount was known to be funded. Each stretch of days with the same
    funding adds to its first day and takes away from the day after its last, so
    what is summed up is one row for each change.
    """
    posted, expires = (parse_loose_date(F.col(c)) for c in ("posted_date", "planned_expiration_date"))
    requests = (
        loans.select("loan_id", "country", posted.alias("posted"), expires.alias("expires"), F.col("loan_amount").cast("long").alias("amount"))
        .dropna()
        .where("posted <= expires")
    )
    # Copies of a request have its loan_id, so they are found where the join needs them and in its order.
    copies = Window.partitionBy(*requests.columns).orderBy("loan_id")
    requests = requests.repartition("loan_id").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    states = funded_by_day(snapshots).withColumnRenamed("loan_id", "_loan")
    during = (F.col("since").isNull() | (F.col("since") <= F.col("expires"))) & (
        F.col("until").isNull() | (F.col("until") > F.greatest("since", "posted"))
    )
    found = requests.join(states.hint("merge"), (F.col("loan_id") == F.col("_loan")) & (F.col("first") | during), "left")
    # Before its first known amount a loan has no money.
    state = F.struct("since", "until", "funded")
    before = F.struct(F.lit(None).cast("date").alias("since"), F.col("since").alias("until"), F.lit(0).alias("funded"))
    each = F.inline(F.when(F.col("first"), F.array(before, state)).otherwise(F.array(state)))
    lacking = F.col("amount") - F.coalesce("funded", F.lit(0))
    stretches = found.select("country", "posted", "expires", "amount", each).where(during & (lacking > 0))
    end = F.least("until", F.date_add("expires", 1))

    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).alias("requests"), (sign * F.col("amount")).alias("amount"), (sign * lacking).alias("lacking"))

    changes = stretches.select("country", F.explode(F.array(change(F.greatest("since", "posted"), 1), change(end, -1))).alias("change"))
    daily = changes.groupBy("country", "change.day").agg(*(F.sum(f"change.{c}").alias(c) for c in ("requests", "amount", "lacking")))
    # One row for each country and day from here on.
    by_day = Window.partitionBy("country").orderBy("day")
    running = daily.select(
        "country",
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        F.sum("requests").over(by_day).alias("open_requests"),
        F.sum("amount").over(by_day).alias("requested_amount"),
        F.sum("lacking").over(by_day).alias("pending_amount"),
    ).where("open_requests > 0")
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1)))
    return running.select("country", days.alias("day"), "open_requests", "requested_amount", "pending_amount")


def time_to_full_funding(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The share of each sector's requests still not fully funded so many days after posting (Kaplan-Meier estimate).

    A request is a distinct combination of loan, sector, posting day and amount. It
    counts as at risk up to the day on which it was first seen fully funded, or else
    up to the last day on which it was seen. Requests never seen are left out.
    """
    requests = (
        loans.select("loan_id", "business_sector", parse_loose_date(F.col("posted_date")).alias("posted"), "loan_amount").dropna().distinct()
    )
    seen = snapshots.groupBy("loan_id", utc_day(F.col("snapshot_at")).alias("seen")).agg(F.max("funded_amount").alias("funded"))
    age = F.date_diff("seen", "posted")
    ends = (
        requests.join(seen, "loan_id")
        .where("seen >= posted")
        .groupBy(*requests.columns)
        .agg(F.min(F.when(F.col("funded") >= F.col("loan_amount"), age)).alias("funded_at"), F.max(age).alias("last"))
    )
    by_age = ends.groupBy("business_sector", F.coalesce("funded_at", "last").alias("day")).agg(
        F.count("*").alias("ended"), F.count("funded_at").alias("funded")
    )
    later = Window.partitionBy("business_sector").orderBy(F.desc("day"))
    at_risk = by_age.withColumn("at_risk", F.sum("ended").over(later)).where("funded > 0")
    so_far = Window.partitionBy("business_sector").orderBy("day")
    return at_risk.select(
        "business_sector", "day", "at_risk", "funded", F.product(1 - F.col("funded") / F.col("at_risk")).over(so_far).alias("open_share")
    )


# Reference SQL (DuckDB dialect): a row for each request and day.
FUNDING_BACKLOG_BY_DAY_SQL = f"""
WITH r AS (
  SELECT DISTINCT loan_id, country, {day_sql("posted_date")} AS posted, {day_sql("planned_expiration_date")} AS expires, loan_amount
  FROM loan_requests),
d AS (
  SELECT *, unnest(generate_series(posted, expires, INTERVAL 1 DAY))::DATE AS day
  FROM r WHERE posted <= expires AND country IS NOT NULL AND loan_amount IS NOT NULL),
s AS (
  SELECT loan_id, CAST(snapshot_at AS DATE) AS day, arg_max(funded_amount, (snapshot_at, funded_amount)) AS funded
  FROM loan_snapshots WHERE funded_amount IS NOT NULL GROUP BY ALL),
k AS (SELECT d.*, coalesce(s.funded, 0) AS funded FROM d ASOF LEFT JOIN s ON d.loan_id = s.loan_id AND d.day >= s.day)
SELECT country, day, count(*)::BIGINT AS open_requests, sum(loan_amount)::BIGINT AS requested_amount,
       sum(loan_amount - funded)::BIGINT AS pending_amount
FROM k WHERE loan_amount > funded GROUP BY ALL
"""

TIME_TO_FULL_FUNDING_SQL = f"""
WITH r AS (
  SELECT DISTINCT loan_id, business_sector, {day_sql("posted_date")} AS posted, loan_amount FROM loan_requests),
e AS (
  SELECT business_sector, min(CASE WHEN funded_amount >= loan_amount THEN CAST(snapshot_at AS DATE) - posted END) AS funded_at,
         max(CAST(snapshot_at AS DATE) - posted) AS last
  FROM r JOIN loan_snapshots USING (loan_id)
  WHERE business_sector IS NOT NULL AND loan_amount IS NOT NULL AND CAST(snapshot_at AS DATE) >= posted
  GROUP BY loan_id, business_sector, posted, loan_amount),
f AS (SELECT business_sector, funded_at AS day, count(*) AS funded FROM e WHERE funded_at IS NOT NULL GROUP BY ALL),
a AS (
  SELECT f.business_sector, f.day, count(*) AS at_risk, any_value(f.funded) AS funded
  FROM f JOIN e ON e.business_sector = f.business_sector AND coalesce(e.funded_at, e.last) >= f.day GROUP BY ALL)
SELECT business_sector, day::INT AS day, at_risk, funded,
       product(1 - funded / at_risk) OVER (PARTITION BY business_sector ORDER BY day) AS open_share
FROM a
"""
