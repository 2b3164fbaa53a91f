"""Gold layer: provider and region revenue marts.

Sums are exact: amounts are summed as whole cents (longs, inside
whole-stage codegen) and turned back into dollars at the end (see
:mod:`clinilake.functions.metrics`).  Distinct visit
counts are exact as well; Spark plans them as a two-level aggregation
(first by group and visit_id, then by group), which spreads a hot group
over many tasks.

Wherever a mart takes enriched claims, it also takes claims summed up
before (:func:`~clinilake.operators.silver.claim_totals`) with the same
attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import (
    EXCHANGE_RATE_TO_LOCAL,
    from_cents,
    guarded_ratio,
    money_sum,
    month_start,
    net_revenue,
    rounded_quotient,
    tier_priority,
)
from clinilake.operators.silver import AMOUNTS

VISIT_MEASURES = ["total_visits", "completed_visits", "no_show_visits", "cancelled_visits"]
CLAIM_MEASURES = ["total_claims", "total_billed", "total_allowed", "total_paid", "total_discount", "denied_claims"]
PERFORMANCE_KEYS = ["provider_id", "provider_name", "specialty", "region_id", "region_name", "network_tier"]
# Rows of the visit grain that one summary row becomes in a single task, so that a large practice is written by many.
ROWS_PER_PART = 10_000


def _count_status(status: str):
    return F.count_if(F.col("visit_status") == F.lit(status))


def _visit_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_visits"),
        _count_status("Completed").alias("completed_visits"),
        _count_status("No-Show").alias("no_show_visits"),
        _count_status("Cancelled").alias("cancelled_visits"),
    ]


def provider_visit_counts(visits_enriched: DataFrame) -> DataFrame:
    """Per provider_id (NULL its own group): all visit rows and exact-status counts."""
    return visits_enriched.groupBy("provider_id").agg(*_visit_measures())


def _claim_measures(claims: DataFrame) -> dict[str, Column]:
    """Distinct visits, claims, denied claims and amounts in cents of a group of claims or claim totals."""
    visits = F.count_distinct("visit_id")
    if "n_claims" in claims.columns:
        sums = {amount: F.sum(f"{amount}_cents") for amount in AMOUNTS}
        return {"visits": visits + F.sum("n_visits"), "claims": F.sum("n_claims"), "denied": F.sum("n_denied"), **sums}
    sums = {amount: money_sum(f"{amount}_amount") for amount in AMOUNTS}
    return {"visits": visits, "claims": F.count(F.lit(1)), "denied": F.count_if(F.col("is_denied")), **sums}


def _claim_totals_cents(claims_enriched: DataFrame) -> DataFrame:
    m = _claim_measures(claims_enriched)
    return claims_enriched.groupBy("provider_id").agg(
        m["claims"].alias("total_claims"),
        *[m[amount].alias(f"total_{amount}") for amount in AMOUNTS],
        m["denied"].alias("denied_claims"),
    )


def provider_claim_totals(claims_enriched: DataFrame) -> DataFrame:
    """Per provider_id: claim rows, exact amount sums and denied claims."""
    t = _claim_totals_cents(claims_enriched)
    return t.select(
        "provider_id",
        "total_claims",
        *[from_cents(c).alias(c) for c in ("total_billed", "total_allowed", "total_paid", "total_discount")],
        "denied_claims",
    )


def gold_provider_performance(
    visits_enriched: DataFrame, claims_enriched: DataFrame, grain: str = "visit", roster: DataFrame | None = None
) -> DataFrame:
    """Provider performance: visit counts, claim totals, denial rate, paid per completed visit.

    ``grain="visit"`` keeps one row per enriched visit row, so a provider's
    measures repeat once per visit.  ``grain="provider"`` returns the
    distinct rows of that mart.  Either way visits are counted per practice
    first and the measures are worked out once for each; the rows of the
    visit grain are repeated from there.

    With ``roster`` (:func:`~clinilake.operators.silver.silver_providers`) the
    visits may be plain ones: their counts meet the roster, not each visit.

    A NULL provider_id matches neither aggregate, so its measures are 0.
    ``average_rev_per_visit`` divides the claim total from before the
    zero-fill: completed visits without claims give NULL.
    """
    if grain not in ("visit", "provider"):
        raise ValueError("grain must be 'visit' or 'provider'")
    if roster is not None:
        counted = provider_visit_counts(visits_enriched).alias("n")
        practices = counted.join(roster.alias("p"), F.col("n.provider_id") == F.col("p.provider_id"), "left").select(
            "n.provider_id", *[f"p.{k}" for k in PERFORMANCE_KEYS[1:]], *[f"n.{m}" for m in VISIT_MEASURES]
        )
        practices = practices.groupBy(*PERFORMANCE_KEYS).agg(*[F.sum(m).alias(m) for m in VISIT_MEASURES])
    else:
        practices = visits_enriched.groupBy(*PERFORMANCE_KEYS).agg(*_visit_measures())
    # A provider listed twice with different attributes has several groups, all with the provider's totals.
    whole = Window.partitionBy("provider_id")
    known = F.col("provider_id").isNotNull()
    v = practices.select(
        *PERFORMANCE_KEYS, F.col("total_visits").alias("_rows"),
        *[F.when(known, F.sum(m).over(whole)).alias(m) for m in VISIT_MEASURES],
    )
    claim_totals = _claim_totals_cents(claims_enriched).alias("ca")
    joined = v.alias("v").join(claim_totals, F.col("v.provider_id") == F.col("ca.provider_id"), "left")
    zero_long = F.lit(0).cast(T.LongType())
    measures = [F.coalesce(F.col(f"v.{m}"), zero_long).alias(m) for m in VISIT_MEASURES]
    measures.append(F.coalesce(F.col("ca.total_claims"), zero_long).alias("total_claims"))
    measures += [
        from_cents(F.coalesce(F.col(f"ca.{m}"), zero_long)).alias(m)
        for m in ("total_billed", "total_allowed", "total_paid", "total_discount")
    ]
    measures.append(F.coalesce(F.col("ca.denied_claims"), zero_long).alias("denied_claims"))
    denial_rate = guarded_ratio(
        F.col("ca.denied_claims"), F.col("ca.total_claims"), 4, null_den_is_zero=True
    )
    completed = F.coalesce(F.col("v.completed_visits"), zero_long)
    avg_rev = F.when(completed == 0, F.lit(0.0)).otherwise(
        from_cents(rounded_quotient(F.col("ca.total_paid"), completed, 0))
    )
    out = joined.select(
        *[F.col(f"v.{k}").alias(k) for k in PERFORMANCE_KEYS],
        *measures,
        denial_rate.alias("denial_rate"),
        avg_rev.alias("average_rev_per_visit"),
        "v._rows",
    )
    return _repeated(out, "_rows") if grain == "visit" else out.drop("_rows")


def _repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, the copies of one row spread over the tasks."""
    columns = [c for c in df.columns if c != times]
    part = F.explode(F.sequence(F.lit(0).cast(T.LongType()), F.floor((F.col(times) - 1) / ROWS_PER_PART)))
    parts = df.select("*", part.alias("_part")).repartition("provider_id", "_part")
    here = F.least(F.lit(ROWS_PER_PART).cast(T.LongType()), F.col(times) - F.col("_part") * ROWS_PER_PART)
    return parts.select(*columns, F.explode(F.sequence(F.lit(1).cast(T.LongType()), here)).alias("_copy")).select(*columns)


def gold_provider_revenue(visit_claims: DataFrame, rate=EXCHANGE_RATE_TO_LOCAL, ordered: bool = True) -> DataFrame:
    """Per provider, visit region and tier priority: claimed visits, sums, net revenue."""
    m = _claim_measures(visit_claims)
    out = visit_claims.groupBy(
        "provider_id", "provider_name", "specialty", "region_id",
        tier_priority("network_tier").alias("tier_priority"),
    ).agg(
        m["visits"].alias("total_visits"),
        from_cents(m["paid"]).alias("total_paid"),
        from_cents(m["billed"]).alias("total_billed"),
        from_cents(m["discount"]).alias("total_discount"),
        net_revenue(m["paid"], m["discount"], rate).alias("revenue_realized_in_cedis"),
    )
    return order_by_revenue(out, "revenue_realized_in_cedis") if ordered else out


def gold_region_revenue(visit_claims: DataFrame, rate=EXCHANGE_RATE_TO_LOCAL, ordered: bool = True) -> DataFrame:
    """Net revenue by visit region and tier priority, after discounts, highest first."""
    m = _claim_measures(visit_claims)
    out = visit_claims.groupBy(
        "region_id", "region_name", "state", tier_priority("network_tier").alias("tier_priority"),
    ).agg(
        m["visits"].alias("total_visits"),
        from_cents(m["billed"]).alias("total_billed"),
        from_cents(m["paid"]).alias("total_paid"),
        from_cents(m["discount"]).alias("total_discount"),
        net_revenue(m["paid"], m["discount"], rate).alias("net_revenue_realized_in_cedis"),
    )
    return order_by_revenue(out, "net_revenue_realized_in_cedis") if ordered else out


def gold_region_monthly(claims_enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Per provider region and visit month: visits, claims, sums, denials, collection rate."""
    m = _claim_measures(claims_enriched)
    out = claims_enriched.groupBy(
        "region_id", "region_name", "network_tier",
        month_start("visit_date").alias("revenue_month"),
    ).agg(
        m["visits"].alias("visit_count"),
        m["claims"].alias("claim_count"),
        *[m[amount].alias(f"_total_{amount}") for amount in AMOUNTS],
        m["denied"].alias("denied_claims"),
    )
    out = out.select(
        "region_id", "region_name", "network_tier", "revenue_month", "visit_count", "claim_count",
        *[from_cents(f"_total_{amount}").alias(f"total_{amount}") for amount in AMOUNTS],
        "denied_claims",
        guarded_ratio("_total_paid", "_total_billed", 4).alias("collection_rate"),
    )
    return order_by_month_region(out) if ordered else out


def order_by_revenue(mart: DataFrame, column: str) -> DataFrame:
    """Highest revenue first, NULLs last; ties unordered."""
    return mart.orderBy(F.col(column).desc_nulls_last())


def order_by_month_region(mart: DataFrame) -> DataFrame:
    """By month, then region name, NULLs last in both."""
    return mart.orderBy(F.col("revenue_month").asc_nulls_last(), F.col("region_name").asc_nulls_last())
