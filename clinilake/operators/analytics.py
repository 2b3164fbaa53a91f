"""Operational revenue-cycle reports over bronze, silver and gold relations.

Each report is one declarative plan: filters sit next to the scans so that
Catalyst pushes them into the Parquet reader, aggregations are partial
before the shuffle (a practice holding a large share of all rows costs one
partial row per task, not one hot task), and small derived tables reach the
joins through adaptive execution, which broadcasts them once their real
size is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import (
    EXCHANGE_RATE_TO_LOCAL,
    as_date,
    cents,
    guarded_ratio,
    money_sum,
    month_start,
    net_revenue,
    from_cents,
    round_decimal,
)
from clinilake.operators.joins import bounded_broadcast
from clinilake.schemas import PAYER_NAMES, VISIT_TYPES

AS_OF = dt.date(2026, 1, 1)


def _date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def _days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast(T.IntegerType())


def payer_denial_summary(claims: DataFrame) -> DataFrame:
    """Per payer name as recorded: claim rows, denied rows, denial rate, billed and paid."""
    g = claims.groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("claim_status") == "Denied").alias("denied"),
        money_sum("billed_amount").alias("_billed"),
        money_sum("paid_amount").alias("_paid"),
    )
    return g.select(
        "payer_name", "claims", "denied",
        guarded_ratio("denied", "claims", 4).alias("denial_rate"),
        from_cents("_billed").alias("total_billed"),
        from_cents("_paid").alias("total_paid"),
    )


def stuck_pending_claims(claims: DataFrame, as_of: dt.date | str = AS_OF, min_age_days: int = 30) -> DataFrame:
    """Distinct claims exactly 'Pending', dated at least ``min_age_days`` before ``as_of``."""
    as_of_col = _date_lit(as_of)
    claim_date = as_date("claim_date")
    pending = claims.where(
        (F.col("claim_status") == "Pending")
        & claim_date.isNotNull()
        & (claim_date <= F.date_sub(as_of_col, min_age_days))
    ).distinct()
    return pending.select(
        "claim_id", "visit_id", "payer_name", "billed_amount",
        claim_date.alias("claim_date"),
        _days_between(as_of_col, claim_date).alias("age_days"),
    )


def under_collected_claims(claims: DataFrame) -> DataFrame:
    """Distinct paid or partially paid claims whose paid amount is below the allowed amount."""
    short = claims.where(
        F.col("claim_status").isin("Paid", "Partially Paid")
        & F.col("paid_amount").isNotNull()
        & F.col("allowed_amount").isNotNull()
        & (cents("paid_amount") < cents("allowed_amount"))
    ).distinct()
    return short.select(
        "claim_id", "payer_name", "claim_status", "allowed_amount", "paid_amount",
        from_cents(cents("allowed_amount") - cents("paid_amount")).alias("shortfall"),
    )


def provider_no_show_rates(visits: DataFrame) -> DataFrame:
    """Per provider_id over raw visit rows: visits, exact 'No-Show' rows and their share."""
    g = visits.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("visit_status") == "No-Show").alias("no_shows"),
    )
    return g.select("provider_id", "visits", "no_shows",
                    guarded_ratio("no_shows", "visits", 4).alias("no_show_rate"))


def resubmitted_visits(claims: DataFrame) -> DataFrame:
    """Visit ids carrying two or more distinct claim ids, the sorted ids and their paid total."""
    distinct_claims = claims.where(F.col("visit_id").isNotNull()).distinct()
    g = distinct_claims.groupBy("visit_id").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.sort_array(F.collect_set("claim_id")).alias("claim_ids"),
        money_sum("paid_amount").alias("_paid"),
    )
    return g.where(F.col("claim_count") >= 2).select(
        "visit_id", "claim_count", "claim_ids", from_cents("_paid").alias("total_paid")
    )


def orphan_claims(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct claims whose visit_id is NULL or matches no visit (anti join keeps NULL keys)."""
    known = visits.select("visit_id")
    return (
        claims.join(known, "visit_id", "left_anti")
        .select("claim_id", "visit_id", "payer_name", "billed_amount", "claim_date")
        .distinct()
    )


def visits_unknown_provider(visits: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct visits whose provider_id is NULL or absent from the roster."""
    known = providers.select("provider_id")
    return (
        visits.join(known, "provider_id", "left_anti")
        .select("visit_id", "provider_id", "visit_date", "visit_status")
        .distinct()
    )


def providers_unknown_region(providers: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct provider rows whose region_id is NULL or absent from the lookup (exact match)."""
    known = bounded_broadcast(regions.select("region_id"))
    return (
        providers.join(known, "region_id", "left_anti")
        .select("provider_id", "provider_name", "region_id")
        .distinct()
    )


def cross_region_visits(visits: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (visit, provider row) pairs whose visit region differs from the provider's home."""
    v = visits.where(F.col("region_id").isNotNull() & F.col("provider_id").isNotNull()).alias("v")
    p = providers.where(F.col("region_id").isNotNull()).select("provider_id", "region_id").alias("p")
    pairs = v.join(
        p,
        (F.col("v.provider_id") == F.col("p.provider_id")) & (F.col("v.region_id") != F.col("p.region_id")),
        "inner",
    )
    return pairs.select(
        F.col("v.visit_id").alias("visit_id"),
        F.col("v.provider_id").alias("provider_id"),
        F.col("v.region_id").alias("visit_region_id"),
        F.col("p.region_id").alias("provider_region_id"),
    ).distinct()


def region_payer_revenue(visit_claims: DataFrame, rate=EXCHANGE_RATE_TO_LOCAL) -> DataFrame:
    """Per visit region and payer as recorded: claimed visits, sums and net revenue."""
    paid, billed, discount = money_sum("paid_amount"), money_sum("billed_amount"), money_sum("discount_amount")
    return visit_claims.groupBy("region_id", "region_name", "payer_name").agg(
        F.count_distinct("visit_id").alias("total_visits"),
        from_cents(billed).alias("total_billed"),
        from_cents(paid).alias("total_paid"),
        from_cents(discount).alias("total_discount"),
        net_revenue(paid, discount, rate).alias("net_revenue"),
    )


def provider_monthly_revenue(claims_enriched: DataFrame) -> DataFrame:
    """Per provider and visit month: claims, claimed visits, billed, paid, collection rate."""
    g = claims_enriched.groupBy("provider_id", month_start("visit_date").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("visit_id").alias("visit_count"),
        money_sum("billed_amount").alias("_billed"),
        money_sum("paid_amount").alias("_paid"),
    )
    return g.select(
        "provider_id", "visit_month", "claim_count", "visit_count",
        from_cents("_billed").alias("total_billed"),
        from_cents("_paid").alias("total_paid"),
        guarded_ratio("_paid", "_billed", 4).alias("collection_rate"),
    )


def specialty_performance(visits_enriched: DataFrame, claims_enriched: DataFrame) -> DataFrame:
    """Per specialty as recorded (NULL its own group): visits, completed, claims, denied, rate.

    Both sides are reduced to the same five columns and unioned, so one
    aggregation (partial before its shuffle) replaces a full outer join and
    NULL specialties from both sides land in one group.
    """
    zero = F.lit(0).cast(T.LongType())
    one = F.lit(1).cast(T.LongType())
    v = visits_enriched.select(
        "specialty", one.alias("v"),
        F.when(F.col("visit_status") == "Completed", one).otherwise(zero).alias("c"),
        zero.alias("k"), zero.alias("d"),
    )
    c = claims_enriched.select(
        "specialty", zero.alias("v"), zero.alias("c"), one.alias("k"),
        F.when(F.col("is_denied"), one).otherwise(zero).alias("d"),
    )
    g = v.unionByName(c).groupBy("specialty").agg(
        F.sum("v").alias("visits"), F.sum("c").alias("completed"),
        F.sum("k").alias("claims"), F.sum("d").alias("denied"),
    )
    return g.select("specialty", "visits", "completed", "claims", "denied",
                    guarded_ratio("denied", "claims", 4).alias("denial_rate"))


def _lag_rows(claims_enriched: DataFrame) -> DataFrame:
    vd, cd = as_date("visit_date"), as_date("claim_date")
    return claims_enriched.where(vd.isNotNull() & cd.isNotNull()).select(
        "payer_name", _days_between(cd, vd).alias("lag_days")
    )


def claim_lag_by_payer(claims_enriched: DataFrame) -> DataFrame:
    """Visit-to-claim lag in days per payer: count, min, max and unrounded mean."""
    return _lag_rows(claims_enriched).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
    )


def claim_lag_quantiles(claims_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the lag per payer.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries one small sketch per payer and task; with ``accuracy``
    10,000 the rank error is at most 0.01% of the group's rows, and every
    reported value is a lag that occurs in the group.
    """
    g = _lag_rows(claims_enriched).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "payer_name", "claims",
        *[F.col("_q")[i].cast(T.IntegerType()).alias(n)
          for i, n in enumerate(("p50_lag_days", "p90_lag_days", "p99_lag_days"))],
    )


def repeat_patients(visits: DataFrame) -> DataFrame:
    """Patients with two or more distinct visits: count, distinct providers, first and last dates."""
    vd = as_date("visit_date")
    g = visits.where(F.col("patient_id").isNotNull() & F.col("visit_id").isNotNull()).groupBy("patient_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("provider_id").alias("providers"),
        F.min(vd).alias("first_visit"),
        F.max(vd).alias("last_visit"),
    )
    return g.where(F.col("visits") >= 2)


def diagnosis_monthly_mix(visits: DataFrame) -> DataFrame:
    """Distinct visits per (visit month, diagnosis code) and the code's share of the month."""
    base = visits.where(F.col("visit_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        month_start("visit_date").alias("visit_month"), "diagnosis_code", "visit_id"
    )
    per_code = base.groupBy("visit_month", "diagnosis_code").agg(F.count_distinct("visit_id").alias("visits"))
    per_month = base.groupBy("visit_month").agg(F.count_distinct("visit_id").alias("_month_visits"))
    return per_code.join(per_month, "visit_month").select(
        "visit_month", "diagnosis_code", "visits",
        guarded_ratio("visits", "_month_visits", 4).alias("share"),
    )


def visit_type_revenue_pivot(visit_claims: DataFrame) -> DataFrame:
    """Paid revenue per visit region, one column per accepted visit type plus all others."""
    names = ["new_patient_paid", "follow_up_paid", "annual_physical_paid", "urgent_care_paid", "telehealth_paid"]
    vt = F.col("visit_type")
    zero = F.lit(0).cast(T.LongType())
    sums = [
        from_cents(F.coalesce(F.sum(F.when(vt == t, cents("paid_amount"))), zero)).alias(n)
        for t, n in zip(VISIT_TYPES, names)
    ]
    other = F.when(vt.isNull() | ~vt.isin(*VISIT_TYPES), cents("paid_amount"))
    sums.append(from_cents(F.coalesce(F.sum(other), zero)).alias("other_paid"))
    return visit_claims.groupBy("region_id").agg(*sums)


def region_collection_trend(region_monthly: DataFrame) -> DataFrame:
    """Each region-month's collection rate beside the previous recorded month's rate.

    The window is partitioned by region over the monthly mart, which holds
    one row per region and month, so no partition grows with the claims.
    """
    keys = ["region_id", "region_name", "network_tier"]
    w = Window.partitionBy(*keys).orderBy("revenue_month")
    m = region_monthly.where(F.col("revenue_month").isNotNull()).select(*keys, "revenue_month", "collection_rate")
    m = m.withColumn("prev_month", F.lag("revenue_month").over(w)).withColumn(
        "prev_collection_rate", F.lag("collection_rate").over(w)
    )
    change = round_decimal(
        F.col("collection_rate").cast("decimal(20,4)") - F.col("prev_collection_rate").cast("decimal(20,4)"), 4
    )
    return m.select(*keys, "revenue_month", "collection_rate", "prev_month", "prev_collection_rate",
                    change.alias("rate_change"))


def claim_status_monthly(claims: DataFrame) -> DataFrame:
    """Distinct claims and billed amount per claim month and recorded status."""
    g = claims.distinct().groupBy(
        month_start("claim_date").alias("claim_month"), "claim_status"
    ).agg(F.count(F.lit(1)).alias("claims"), money_sum("billed_amount").alias("_billed"))
    return g.select("claim_month", "claim_status", "claims", from_cents("_billed").alias("total_billed"))


def denials_by_diagnosis(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Claims left-joined to visits, per diagnosis code: claims, denied, denial rate."""
    c = claims.select("visit_id", "claim_status").alias("c")
    v = visits.select("visit_id", "diagnosis_code").alias("v")
    j = c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left")
    g = j.groupBy("v.diagnosis_code").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("c.claim_status") == "Denied").alias("denied"),
    )
    return g.select("diagnosis_code", "claims", "denied",
                    guarded_ratio("denied", "claims", 4).alias("denial_rate"))


def unbilled_completed_visits(visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct completed visits whose visit_id appears on no claim."""
    completed = visits.where(F.col("visit_id").isNotNull() & (F.col("visit_status") == "Completed"))
    billed = claims.where(F.col("visit_id").isNotNull()).select("visit_id")
    return (
        completed.join(billed, "visit_id", "left_anti")
        .select("visit_id", "patient_id", "provider_id", "visit_date")
        .distinct()
    )


def timely_filing_violations(claims: DataFrame, visits: DataFrame, filing_limit_days: int = 90) -> DataFrame:
    """Distinct claims filed more than ``filing_limit_days`` after their visit date."""
    c = claims.where(F.col("visit_id").isNotNull() & F.col("claim_date").isNotNull()).distinct().select(
        "claim_id", "visit_id", "payer_name", as_date("claim_date").alias("claim_date")
    )
    v = visits.where(F.col("visit_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visit_id", as_date("visit_date").alias("visit_date")
    ).distinct()
    j = c.join(v, "visit_id").withColumn("lag_days", _days_between(F.col("claim_date"), F.col("visit_date")))
    return j.where(F.col("lag_days") > filing_limit_days).select(
        "claim_id", "visit_id", "payer_name", "visit_date", "claim_date", "lag_days"
    )


def denial_recovery(claims: DataFrame) -> DataFrame:
    """Per payer: visits with a denied claim, and those later recovered by a paid claim.

    The earliest denial date per (payer, visit) is joined to the latest paid
    or partially paid claim date per visit; a visit is recovered when the
    latter is on or after the former.  Both sides are aggregates keyed by
    visit, so the join never meets a hot key, and re-sent claims change
    neither date.
    """
    base = claims.where(F.col("visit_id").isNotNull())
    cd = as_date("claim_date")
    denied = base.where((F.col("claim_status") == "Denied") & cd.isNotNull()).groupBy("payer_name", "visit_id").agg(
        F.min(cd).alias("denied_on")
    )
    paid = base.where(F.col("claim_status").isin("Paid", "Partially Paid") & cd.isNotNull()).groupBy("visit_id").agg(
        F.max(cd).alias("last_paid_on")
    )
    j = denied.join(paid, "visit_id", "left")
    g = j.groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("denied_visits"),
        F.count_if(F.col("last_paid_on") >= F.col("denied_on")).alias("recovered_visits"),
    )
    return g.select("payer_name", "denied_visits", "recovered_visits",
                    guarded_ratio("recovered_visits", "denied_visits", 4).alias("recovery_rate"))


def top_providers_per_region(provider_revenue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-earning provider rows per visit region, ties broken by the mart key.

    A row-number filter over a window lets Spark insert a partial group
    limit before the shuffle, so each task sends at most ``k`` rows per
    region however many providers a region has.
    """
    w = Window.partitionBy("region_id").orderBy(
        F.col("revenue_realized_in_cedis").desc_nulls_last(),
        F.col("provider_id").asc_nulls_last(),
        F.col("provider_name").asc_nulls_last(),
        F.col("specialty").asc_nulls_last(),
        F.col("tier_priority").asc_nulls_last(),
    )
    ranked = provider_revenue.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
    return ranked.where(F.col("rank") <= k).select(
        "region_id", "rank", "provider_id", "provider_name", "tier_priority", "revenue_realized_in_cedis"
    )


def revenue_reconciliation(claims: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Paid totals of the claims and of each revenue mart, and whether each agrees with the claims."""
    parts = [claims.agg(money_sum("paid_amount").alias("_paid")).select(
        F.lit("bronze_insurance_claims").alias("source"), "_paid")]
    for name, mart in marts.items():
        parts.append(mart.agg(money_sum("total_paid").alias("_paid")).select(F.lit(name).alias("source"), "_paid"))
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p)
    # Four one-row aggregates: a global window over them is a single tiny task.
    claims_total = F.max(F.when(F.col("source") == "bronze_insurance_claims", F.col("_paid"))).over(
        Window.partitionBy()
    )
    return totals.select(
        "source",
        from_cents("_paid").alias("total_paid"),
        F.coalesce(F.col("_paid") == claims_total, F.col("_paid").isNull() & claims_total.isNull()).alias("agrees"),
    )


def payer_name_variants(claims: DataFrame, accepted=None) -> DataFrame:
    """Recorded payer names grouped by a normal form (case and all whitespace removed).

    One row per recorded non-NULL payer name with its normal form, claim
    rows, billed and paid totals, whether the name is an accepted spelling,
    and how many recorded spellings share its normal form.  It sizes how
    much revenue the payer reports split off into spelling variants.
    """
    accepted = list(accepted or PAYER_NAMES)
    key = F.lower(F.regexp_replace(F.col("payer_name"), r"\s", ""))
    per_name = claims.where(F.col("payer_name").isNotNull()).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        money_sum("billed_amount").alias("_billed"),
        money_sum("paid_amount").alias("_paid"),
    ).withColumn("payer_key", key)
    # One row per recorded spelling: a window over a normal form holds a handful of rows.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("payer_key"))
    return per_name.select(
        "payer_key", "payer_name", "claims",
        from_cents("_billed").alias("total_billed"),
        from_cents("_paid").alias("total_paid"),
        F.col("payer_name").isin(*accepted).alias("is_accepted"),
        spellings.alias("spellings"),
    )


def visit_reexport_conflicts(visits: DataFrame) -> DataFrame:
    """Visit ids exported as two or more different rows, with the latest version's status.

    Exact re-sends count once.  The latest version is the one with the
    greatest created_at (NULL oldest), ties broken by the greater status.
    """
    versions = visits.where(F.col("visit_id").isNotNull()).distinct()
    order = F.struct(F.coalesce(F.col("created_at"), F.lit("")), F.coalesce(F.col("visit_status"), F.lit("")))
    g = versions.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("visit_status")).alias("statuses"),
        F.max_by("visit_status", order).alias("latest_status"),
        F.max("created_at").alias("latest_created_at"),
    )
    return g.where(F.col("versions") >= 2)
