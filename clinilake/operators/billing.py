"""Month-end billing reports: reversals, run-off, and revenue restated without repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.metrics import EXCHANGE_RATE_TO_LOCAL, as_date, cents, from_cents, month_start, net_revenue

AMOUNTS = ["billed_amount", "allowed_amount", "paid_amount", "discount_amount"]
#: Claim statuses by how far they settle a visit.
CLAIM_OUTCOMES = ["Paid", "Partially Paid", "Pending", "Denied"]
MART_GROUP = ["region_id", "region_name", "state", "tier_priority"]


def claim_reversal_pairs(claims: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Each reversal with the claim that it cancels: same visit, and each amount the other's negative.

    Reversals and originals that match each other are paired in order of date and id, so no
    original is used twice. Only claims of visits with a reversal are compared.
    """
    columns = ["claim_id", "visit_id", "claim_date", *AMOUNTS]
    rows = claims.select(*columns).unionByName(adjustments.select(*columns))
    below = [cents(a) <= 0 for a in AMOUNTS[1:]]
    reversals = rows.where((cents("billed_amount") < 0) & below[0] & below[1] & below[2]).distinct()
    originals = rows.where(cents("billed_amount") > 0).join(reversals.select("visit_id"), "visit_id", "left_semi").distinct()

    keys = ["visit_id", *[f"_{a}" for a in AMOUNTS]]
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("claim_date").asc_nulls_last(), "claim_id")).alias("_turn")

    def in_turn(df: DataFrame, sign: int) -> DataFrame:
        return df.select("*", *[(cents(a) * sign).alias(f"_{a}") for a in AMOUNTS]).select("*", turn)

    cancelled = in_turn(originals, 1).select(
        *keys, "_turn", F.col("claim_id").alias("original_claim_id"), F.col("claim_date").alias("original_date")
    )
    return in_turn(reversals, -1).join(cancelled, [*keys, "_turn"], "left").select(
        F.col("claim_id").alias("reversal_claim_id"), "original_claim_id", "visit_id",
        F.col("claim_date").alias("reversal_date"), "original_date", "billed_amount", "paid_amount",
    )


def _months(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date)


def claims_run_off_triangle(claims: DataFrame, visits: DataFrame, valued_on: dt.date) -> DataFrame:
    """Claims, billed and paid so far per visit month and months elapsed, as known on ``valued_on``.

    ``claims`` and ``visits`` have one row per id. They are reduced to a row per visit month
    and lag before the running sums, which therefore run over the calendar only.
    """
    last = F.lit(valued_on)
    dated = claims.where(as_date("claim_date") <= last).join(
        visits.where(as_date("visit_date") <= last).select("visit_id", "visit_date"), "visit_id"
    )
    lag = F.greatest(_months(as_date("claim_date")) - _months(as_date("visit_date")), F.lit(0))
    added = dated.groupBy(month_start("visit_date").alias("visit_month"), lag.alias("months_elapsed")).agg(
        F.count("*").alias("claims"), F.sum(cents("billed_amount")).alias("billed"), F.sum(cents("paid_amount")).alias("paid")
    )
    cells = added.select("visit_month").distinct().select(
        "visit_month", F.explode(F.sequence(F.lit(0), _months(last) - _months("visit_month"))).alias("months_elapsed")
    )
    so_far = Window.partitionBy("visit_month").orderBy("months_elapsed")

    def running(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0).cast("long"))

    return cells.join(added, ["visit_month", "months_elapsed"], "left").select(
        "visit_month", "months_elapsed", running("claims").alias("claims"),
        from_cents(running("billed")).alias("total_billed"), from_cents(running("paid")).alias("total_paid"),
    )


def revenue_restatement(visit_claims: DataFrame, claims: DataFrame, visits: DataFrame, rate=EXCHANGE_RATE_TO_LOCAL) -> DataFrame:
    """Net revenue per region as the marts report it, and with every claim counted once.

    ``visit_claims`` repeats a claim whose visit or provider is repeated; ``claims`` and
    ``visits`` have one row per id.
    """
    def sums(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("region_id").agg(
            F.sum(cents("paid_amount")).alias(f"{name}_paid"), F.sum(cents("discount_amount")).alias(f"{name}_discount")
        )

    once = claims.join(visits.select("visit_id", "region_id"), "visit_id", "left")
    both = sums(visit_claims, "reported").unionByName(sums(once, "restated"), allowMissingColumns=True)
    names = ("reported", "restated")
    totals = both.groupBy("region_id").agg(*[F.max(f"{n}_{part}").alias(f"{n}_{part}") for n in names for part in ("paid", "discount")])
    return totals.select(
        "region_id", *[from_cents(f"{n}_paid").alias(f"{n}_paid") for n in names],
        *[net_revenue(f"{n}_paid", f"{n}_discount", rate).alias(f"{n}_net") for n in names],
    ).withColumn("overstatement", from_cents(cents("reported_net") - cents("restated_net")))


def compare_region_revenue(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """Two builds of the region revenue mart side by side; a group may be in one of them only."""
    net = F.col("net_revenue_realized_in_cedis")
    rows = prod.select(*MART_GROUP, "total_paid", "total_discount", net.alias("prod_net_revenue")).unionByName(
        dev.select(*MART_GROUP, net.alias("dev_net_revenue")), allowMissingColumns=True
    )
    values = ["total_paid", "total_discount", "prod_net_revenue", "dev_net_revenue"]
    return rows.groupBy(*MART_GROUP).agg(*[F.max(v).alias(v) for v in values]).withColumn(
        "difference", from_cents(cents("dev_net_revenue") - cents("prod_net_revenue"))
    )


def month_end_accrual(triangle: DataFrame) -> DataFrame:
    """Per visit month, what is still to be paid if it runs off as earlier months did.

    ``triangle`` is that of ``claims_run_off_triangle``. Paid totals grow from one elapsed month
    to the next by a factor that all months with both have in common; a month's latest total
    is multiplied by the factors ahead of it. Windows run over the calendar only.
    """
    later = F.lead(cents("total_paid")).over(Window.partitionBy("visit_month").orderBy("months_elapsed"))
    totals = triangle.select("months_elapsed", cents("total_paid").alias("paid"), later.alias("later"))
    sums = totals.where(F.col("later").isNotNull()).groupBy("months_elapsed").agg(F.sum("paid").alias("paid"), F.sum("later").alias("later"))
    factor = F.when(F.col("paid") == 0, 1.0).otherwise(F.col("later") / F.col("paid"))
    ahead = Window.orderBy(F.desc("months_elapsed")).rowsBetween(Window.unboundedPreceding, 0)
    growth = sums.select("months_elapsed", factor.alias("factor")).select("months_elapsed", F.product("factor").over(ahead).alias("growth"))
    latest = triangle.groupBy("visit_month").agg(F.max(F.struct("months_elapsed", "total_paid")).alias("last"))
    grown = latest.select("visit_month", "last.months_elapsed", F.col("last.total_paid").alias("paid_to_date")).join(growth, "months_elapsed", "left")
    return grown.select(
        "visit_month", "months_elapsed", "paid_to_date", F.coalesce("growth", F.lit(1.0)).alias("growth")
    ).withColumn("expected_paid", F.round(F.col("paid_to_date") * F.col("growth"), 2)).withColumn(
        "accrual", from_cents(cents("expected_paid") - cents("paid_to_date"))
    )


def visit_billing_outcomes(visits: DataFrame, claims: DataFrame, reversal_pairs: DataFrame) -> DataFrame:
    """Per visit, how its billing stands and what is still outstanding.

    ``visits`` and ``claims`` have one row per id; ``claims`` includes adjustments. Reversals and
    the claims that they cancel do not stand, but their payments count. Of the standing
    claims, the status that comes first in ``CLAIM_OUTCOMES`` decides.
    """
    cancelled = reversal_pairs.select(F.col("original_claim_id").alias("claim_id"), F.lit(True).alias("cancelled")).dropna().distinct()
    stands = F.col("cancelled").isNull() & ~F.coalesce(F.col("billed_amount") < 0, F.lit(False))
    place = F.coalesce(*[F.when(F.col("claim_status") == status, i) for i, status in enumerate(CLAIM_OUTCOMES)], F.lit(len(CLAIM_OUTCOMES)))
    allowed = [F.max(F.when(F.col("place") == i, cents("allowed_amount"))) for i in range(len(CLAIM_OUTCOMES) + 1)]
    per_visit = claims.where(F.col("visit_id").isNotNull()).join(cancelled, "claim_id", "left").withColumn("place", F.when(stands, place)).groupBy("visit_id").agg(
        F.count("place").alias("standing"), F.min("place").alias("first"), F.sum(cents("paid_amount")).alias("paid"), F.array(*allowed).alias("allowed")
    )
    labels = F.array(*[F.lit(label) for label in (*CLAIM_OUTCOMES, "Other")])
    unbilled = F.when(F.col("visit_status") == "Completed", "Unbilled").otherwise("Nothing to bill")
    paid, expected = F.coalesce("paid", F.lit(0).cast("long")), F.get("allowed", "first")
    return visits.select("visit_id", "visit_status").join(per_visit, "visit_id", "left").select(
        "visit_id", "visit_status", F.coalesce("standing", F.lit(0).cast("long")).alias("standing_claims"),
        F.coalesce(F.get(labels, "first"), unbilled).alias("outcome"), from_cents(paid).alias("total_paid"), from_cents(expected).alias("expected_amount"),
        F.when(expected.isNotNull(), from_cents(F.greatest(expected - paid, F.lit(0)))).alias("outstanding"),
    )
