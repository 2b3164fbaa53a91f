"""Approximate jobs stay inside their allowed error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinilake.operators import analytics, approx
from clinilake.plans.model import ClinicModel
from clinilake.sources.tables import ClinicSources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark):
    from tests.conftest import data_root

    return ClinicModel.from_sources(ClinicSources.load(spark, f"{data_root()}/{request.param}", with_changes=False))


def _ok(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_distinct_patients(model):
    v = model.bronze_patient_visits
    exact = {r.region_id: (r.visits, r.n) for r in v.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("n")).collect()}
    got = {r.region_id: (r.visits, r.approx_patients) for r in approx.distinct_patients_by_region_approx(v).collect()}
    assert got.keys() == exact.keys()
    for k, (visits, est) in got.items():
        assert visits == exact[k][0] and _ok(est, exact[k][1]), k


def test_monthly_visits(model):
    exact = {tuple(r[:4]): (r.visit_count, r.claim_count, r.total_paid) for r in model.gold_region_monthly.collect()}
    got = {tuple(r[:4]): (r.approx_visit_count, r.claim_count, r.total_paid)
           for r in approx.region_monthly_visits_approx(model.silver_claims).collect()}
    assert got.keys() == exact.keys()
    for k, (est, claims, paid) in got.items():
        assert (claims, paid) == exact[k][1:] and _ok(est, exact[k][0]), k


def test_frequent_diagnoses(model):
    v = model.bronze_patient_visits
    n = {r.region_id: r.c for r in v.groupBy("region_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    counts = {(r.region_id, r.diagnosis_code): r.c
              for r in v.groupBy("region_id", "diagnosis_code").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r.region_id, r.diagnosis_code): r.approx_visits for r in approx.frequent_diagnoses_approx(v).collect()}
    for key, c in counts.items():
        if c >= 0.05 * n[key[0]]:
            assert key in got
        if c < 0.04 * n[key[0]]:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.01 * n[key[0]]


def test_lag_quantiles(model):
    claims = model.silver_claims
    vd, cd = F.col("visit_date").cast("date"), F.col("claim_date").cast("date")
    lags = claims.where(vd.isNotNull() & cd.isNotNull()).select("payer_name", F.datediff(cd, vd).alias("lag"))
    by_payer: dict = {}
    for r in lags.collect():
        by_payer.setdefault(r.payer_name, []).append(r.lag)
    for r in analytics.claim_lag_quantiles(claims).collect():
        values = sorted(by_payer[r.payer_name])
        assert r.claims == len(values)
        for q, est in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days), (0.99, r.p99_lag_days)):
            assert est in values
            lo = values.index(est)
            hi = len(values) - 1 - values[::-1].index(est)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
