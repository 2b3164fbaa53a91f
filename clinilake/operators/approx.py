"""Approximate aggregates with exact answers for small groups.

Distinct counts over huge groups are estimated with HyperLogLog++
(``approx_count_distinct``): each task keeps one fixed-size sketch per
group, so the shuffle no longer carries every distinct value.  A sketch is
not exact for small groups, so groups whose estimate is below
``exact_below`` are recounted exactly; the recount only reads the rows of
those small groups (a semi join on their keys) and is cheap by
construction.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import from_cents, money_sum, month_start

# Estimates below this bound are replaced by exact counts.  With a relative
# standard deviation of 1% the estimate of a group holding fewer than 100
# distinct values is far below it.
EXACT_BELOW = 1_000
RSD = 0.01


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def approx_distinct_by(
    df: DataFrame,
    keys: list[str],
    column: str,
    alias: str,
    extra_aggs: list[Column] | None = None,
    exact_below: int = EXACT_BELOW,
    rsd: float = RSD,
) -> DataFrame:
    """Per group of ``keys`` (NULLs grouped together): estimated distinct non-NULL ``column``.

    Groups whose estimate is below ``exact_below`` get the exact count.
    ``extra_aggs`` are computed in the same pass.
    """
    est = df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).alias("_approx"), *(extra_aggs or [])
    )
    small_keys = est.where(F.col("_approx") < exact_below).select(*keys)
    small_rows = df.join(small_keys, _null_safe_on(df, small_keys, keys), "left_semi")
    exact = small_rows.groupBy(*keys).agg(F.count_distinct(column).alias("_exact"))
    e, x = est.alias("e"), exact.alias("x")
    cond = reduce(lambda a, b: a & b, [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys])
    joined = e.join(x, cond, "left")
    rest = [c for c in est.columns if c not in keys and c != "_approx"]
    return joined.select(
        *[F.col(f"e.{k}").alias(k) for k in keys],
        F.coalesce(F.col("x._exact"), F.col("e._approx")).cast(T.LongType()).alias(alias),
        *[F.col(f"e.{c}").alias(c) for c in rest],
    )


def distinct_patients_by_region_approx(visits: DataFrame) -> DataFrame:
    """Per visit region as recorded: exact visit rows and estimated distinct patients."""
    out = approx_distinct_by(
        visits, ["region_id"], "patient_id", "approx_patients",
        extra_aggs=[F.count(F.lit(1)).alias("visits")],
    )
    return out.select("region_id", "visits", "approx_patients")


def region_monthly_visits_approx(claims_enriched: DataFrame) -> DataFrame:
    """The regional monthly mart's groups with an estimated distinct-visit count."""
    keys = ["region_id", "region_name", "network_tier", "revenue_month"]
    df = claims_enriched.withColumn("revenue_month", month_start("visit_date"))
    out = approx_distinct_by(
        df, keys, "visit_id", "approx_visit_count",
        extra_aggs=[F.count(F.lit(1)).alias("claim_count"), money_sum("paid_amount").alias("_paid")],
    )
    return out.select(*keys, "approx_visit_count", "claim_count", from_cents("_paid").alias("total_paid"))


def frequent_diagnoses_approx(visits: DataFrame, support: float = 0.05) -> DataFrame:
    """Diagnosis codes holding at least ``support`` of a region's visit rows.

    Counting (region, code) pairs is a plain partial aggregation whose
    shuffle is bounded by the number of distinct pairs, so the counts are
    exact at no extra cost; the region totals are one row per region.
    """
    pairs = visits.groupBy("region_id", "diagnosis_code").agg(F.count(F.lit(1)).alias("approx_visits"))
    totals = visits.groupBy("region_id").agg(F.count(F.lit(1)).alias("_n"))
    p, t = pairs.alias("p"), totals.alias("t")
    j = p.join(t, F.col("p.region_id").eqNullSafe(F.col("t.region_id")))
    # Compare in integers: count / n >= num / den  <=>  count * den >= num * n.
    frac = Fraction(str(support)).limit_denominator(1_000_000)
    keep = F.col("p.approx_visits") * F.lit(frac.denominator) >= F.lit(frac.numerator) * F.col("t._n")
    return j.where(keep).select(
        F.col("p.region_id").alias("region_id"),
        F.col("p.diagnosis_code").alias("diagnosis_code"),
        F.col("p.approx_visits").alias("approx_visits"),
    )
