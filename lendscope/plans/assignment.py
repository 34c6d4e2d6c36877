"""Assigning open loans to partners that can take only so many.

What a partner may take depends on a loan's country and sector alone. So the work is
done on how many loans each country and sector has, one row for every partner that
fits, whatever the number of loans. Each such demand splits its loans among its
partners by their weights. Partners that would get too many lose weight and the others
gain, round by round, until the total is close to a bound that no assignment exceeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.plans.lenders import lender_lending_totals
from lendscope.sources.tables import dealt_out, stored

DEMAND = ["country", "business_sector"]
# Rounds planned as one query, and how many there may be in all.
ROUNDS_TOGETHER = 4
MOST_ROUNDS = 80
CLOSE_ENOUGH = 0.98
# Loans numbered by one task at a time, and places listed at a time.
NUMBERED_TOGETHER = 100_000


def open_loans(loans: DataFrame) -> DataFrame:
    """``loan_id, country, business_sector`` of loans that lack money, by each loan's row with the smallest need."""
    known = loans.dropna(subset=["loan_id", "amount_needed", *DEMAND])
    first = dealt_out(known, "loan_id").groupBy("loan_id").agg(F.min(F.struct("amount_needed", *DEMAND)).alias("_row"))
    return first.where("_row.amount_needed > 0").select("loan_id", *(f"_row.{c}" for c in DEMAND))


def _weighted(pairs: DataFrame) -> DataFrame:
    """One round: ``share`` of each demand's loans by weight, the partner's ``load`` of them, and its next weight."""
    total = F.sum("weight").over(Window.partitionBy(*DEMAND))
    shared = pairs.withColumn("share", F.col("loans") * F.col("weight") / total)
    loaded = shared.withColumn("load", F.sum("share").over(Window.partitionBy("partner_id")))
    change = F.greatest(F.lit(1e-3), F.least(F.lit(1e3), F.col("capacity") / F.col("load")))
    # Kept within what a double can hold.
    return loaded.withColumns({"used": F.col("weight"), "weight": F.greatest(F.lit(1e-140), F.least(F.lit(1e140), F.col("weight") * change))})


def _close(pairs: DataFrame) -> bool:
    """Whether the shares that fit are close to the most that any assignment could reach.

    For any weight, a loan goes to a partner below it, which takes no more than its
    capacity, or belongs to a demand with a partner at or above it. The bound is the
    smallest sum of these two over all powers of two.
    """
    level = F.floor(F.log2("used"))
    partners = pairs.groupBy("partner_id").agg(F.first(level).alias("level"), F.first("capacity").alias("n"), F.first("load").alias("load"))
    demands = pairs.groupBy(*DEMAND).agg(F.max(level).alias("level"), F.first("loans").alias("n"))
    # At most a thousand levels.
    taken = partners.groupBy("level").agg(F.sum("n").alias("n"), F.sum(F.least("n", "load")).alias("fits")).collect()
    wanted = demands.groupBy("level").agg(F.sum("n").alias("n")).collect()
    cuts = {r.level for r in taken} | {float("inf")}
    bound = min((sum(r.n for r in taken if r.level < cut) + sum(r.n for r in wanted if r.level >= cut) for cut in cuts), default=0)
    return sum(r.fits for r in taken) >= CLOSE_ENOUGH * bound


def _up_to(bids: DataFrame, keys: list[str], limit: str) -> DataFrame:
    """``bids`` cut so that those of each key add up to its limit at most, in an order that differs between keys."""
    order = F.xxhash64(*DEMAND, "partner_id")
    before = F.coalesce(F.sum("bid").over(Window.partitionBy(*keys).orderBy(order, *DEMAND, "partner_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return bids.withColumn("bid", F.greatest(F.lit(0), F.least(F.col("bid"), F.col(limit) - before)))


def loans_per_partner(pairs: DataFrame) -> DataFrame:
    """How many loans of each demand each partner gets: ``pairs`` with ``given``.

    ``pairs`` has a row for each demand and fitting partner: ``country,
    business_sector, partner_id``, the demand's ``loans`` and the partner's
    ``capacity``, both above 0. No demand is left with loans while a partner of its
    has room.
    """
    pairs = stored(_weighted(pairs.withColumn("weight", F.col("capacity").cast("double"))), "loan-shares")
    for _ in range(0, MOST_ROUNDS, ROUNDS_TOGETHER):
        if _close(pairs):
            break
        for _ in range(ROUNDS_TOGETHER):
            pairs = _weighted(pairs)
        pairs = stored(pairs, "loan-shares")

    fitting = F.col("share") * F.least(F.lit(1.0), F.col("capacity") / F.col("load"))
    bids = pairs.select(*DEMAND, "partner_id", "loans", "capacity", F.lit(0).cast("long").alias("given"), F.ceil(fitting).alias("bid"))
    bids = bids.withColumns({"left": F.col("loans"), "room": F.col("capacity")})
    while True:
        # Whole loans: bids are cut to what the demand has and the partner can take.
        taken = _up_to(_up_to(bids, DEMAND, "left"), ["partner_id"], "room").withColumn("given", F.col("given") + F.col("bid"))
        rest = {
            "left": F.col("loans") - F.sum("given").over(Window.partitionBy(*DEMAND)),
            "room": F.col("capacity") - F.sum("given").over(Window.partitionBy("partner_id")),
        }
        bids = stored(taken.withColumns(rest).withColumn("bid", F.least("left", "room")), "loan-bids")
        if bids.where("bid > 0").isEmpty():
            return bids.select(*DEMAND, "partner_id", "given")


def _numbered(loans: DataFrame) -> DataFrame:
    """``loans`` with ``number``, from 0 within each demand. A large demand is numbered in many tasks."""
    groups = 1 + loans.count() // NUMBERED_TOGETHER
    grouped = loans.withColumn("_group", F.pmod(F.xxhash64("loan_id"), F.lit(groups)))
    before = Window.partitionBy(*DEMAND).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy(*DEMAND, "_group").count().select(*DEMAND, "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*DEMAND, "_group").orderBy("loan_id")) - 1
    return grouped.withColumn("_within", within).join(starts, [*DEMAND, "_group"]).select(*loans.columns, (F.col("_start") + F.col("_within")).alias("number"))


def open_loan_assignment(loans: DataFrame, partners: DataFrame, percent: int = 1) -> DataFrame:
    """Each open loan with the partner that it goes to, or null.

    A partner fits if it has a theme row with the loan's country and its sector as
    theme. It takes at most ``percent`` of the loans that it made so far, rounded down.
    No loan is left over while a fitting partner has room, and about as many loans find
    a partner as the limits allow.
    """
    waiting = stored(open_loans(loans), "open-loans")
    capacity = F.floor(F.col("total_loans") * percent / 100)
    limits = lender_lending_totals(partners).select("partner_id", capacity.alias("capacity")).where("capacity > 0")
    fits = partners.select("partner_id", "country", F.col("loan_theme_type").alias("business_sector")).distinct()
    demands = waiting.groupBy(*DEMAND).agg(F.count("*").alias("loans"))
    # A small file can hold very many fits, since they compress well.
    given = loans_per_partner(demands.join(fits.hint("merge"), DEMAND).join(limits, "partner_id")).where("given > 0")

    # A partner's loans of one demand are those with the numbers from first to last.
    until = F.sum("given").over(Window.partitionBy(*DEMAND).orderBy("partner_id"))
    ranges = given.withColumn("last", until - 1).withColumn("first", F.col("last") - F.col("given") + 1)
    blocks = ranges.withColumn("start", F.explode(F.sequence("first", "last", F.lit(NUMBERED_TOGETHER).cast("long"))))
    end = F.least(F.col("last"), F.col("start") + NUMBERED_TOGETHER - 1)
    places = blocks.select(*DEMAND, "partner_id", F.explode(F.sequence("start", end)).alias("number"))
    # There are as many places as loans, though they come from few ranges: too many to send to every task.
    return _numbered(waiting).join(places.hint("merge"), [*DEMAND, "number"], "left").select("loan_id", *DEMAND, "partner_id")
