"""Gold marts on the edge fixture: orphans, unknown keys, cross-region visits, ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinilake.operators import silver
from clinilake.plans.model import ClinicModel
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def model(spark):
    return ClinicModel(*edge_tables(spark))


def test_region_revenue_in_order(model):
    rows = [
        (r.region_id, r.tier_priority, r.total_visits, r.total_billed, r.total_paid, r.total_discount,
         r.net_revenue_realized_in_cedis)
        for r in model.gold_region_revenue.collect()
    ]
    assert rows == [
        ("G3", 0, 1, 200.0, 110.01, 20.0, 1183.51),
        ("G1", 1, 1, 200.0, 90.0, 20.0, 964.6),
        ("G2", 3, 2, 80.0, 80.0, 0.0, 875.2),
        ("GX", 0, 1, 50.0, 0.0, 60.0, -60.0),
        (None, 0, 0, 40.0, 50.0, None, None),
    ]


def test_provider_revenue_in_order(model):
    rows = [(r.provider_id, r.region_id, r.total_visits, r.revenue_realized_in_cedis)
            for r in model.gold_provider_revenue.collect()]
    assert rows == [
        ("D1", "G3", 1, 1183.51),
        ("D1", "G1", 1, 964.6),
        (None, "G2", 1, 875.2),
        ("D2", "G2", 1, 0.0),
        ("D3", "GX", 1, -60.0),
        (None, None, 0, None),
    ]


def test_region_monthly_in_order(model):
    rows = [
        (r.region_id, str(r.revenue_month) if r.revenue_month else None, r.visit_count, r.claim_count,
         r.total_billed, r.total_paid, r.denied_claims, r.collection_rate)
        for r in model.gold_region_monthly.collect()
    ]
    assert rows == [
        ("G1", "2025-01-01", 2, 3, 400.0, 200.01, 1, 0.5),
        ("G2", "2025-02-01", 1, 1, 0.0, 0.0, 0, 0.0),
        ("GX", "2025-02-01", 1, 1, 50.0, 0.0, 0, 0.0),
        (None, "2025-03-01", 1, 1, 80.0, 80.0, 0, 1.0),
        (None, None, 1, 1, 40.0, 50.0, 0, 1.25),
    ]


def test_provider_performance_both_grains(model):
    visit_grain = model.gold_provider_performance.collect()
    assert len(visit_grain) == 7
    assert sum(1 for r in visit_grain if r.provider_id == "D1") == 3
    by_provider = {
        r.provider_id: (r.total_visits, r.completed_visits, r.total_claims, r.total_paid, r.denial_rate,
                        r.average_rev_per_visit)
        for r in model.gold_provider_performance_dedup.collect()
    }
    assert by_provider == {
        "D1": (3, 2, 3, 200.01, 0.3333, 100.01),
        "D2": (1, 0, 1, 0.0, 0.0, 0.0),
        "D3": (1, 1, 1, 0.0, 0.0, 0.0),
        "D5": (1, 1, 0, 0.0, 0.0, None),
        "DX": (1, 1, 1, 80.0, 0.0, 80.0),
    }
    assert {tuple(r) for r in visit_grain} == {tuple(r) for r in model.gold_provider_performance_dedup.collect()}


def test_silver_keys_come_from_the_declared_side(model):
    roster = {r.provider_id: r.region_id for r in model.silver_provider_roster.collect()}
    providers = {r.provider_id: r.region_id for r in model.silver_providers.collect()}
    assert roster["D3"] is None and providers["D3"] == "GX"
    vc = {r.claim_id: (r.visit_id, r.provider_id, r.region_id) for r in model.silver_visit_claims.collect()}
    assert vc["K7"] == (None, None, None)
    assert vc["K6"] == ("E7", None, "G2")
    assert vc["K3"] == ("E2", "D1", "G3")
    claims = {r.claim_id: (r.visit_id, r.region_id, r.is_denied, r.net_expected_amount)
              for r in model.silver_claims.collect()}
    assert claims["K7"] == ("EX", None, None, None)
    assert claims["K3"][1] == "G1"
    assert claims["K5"][2] is False and claims["K5"][3] == -10.0


def test_repeated_provider_rows_multiply_visits(spark):
    providers, visits, claims, regions = edge_tables(spark)
    doubled = providers.unionByName(providers.where("provider_id = 'D1'").withColumn("specialty", providers.specialty))
    m = ClinicModel(doubled, visits, claims, regions)
    counts = {r.provider_id: r.total_visits for r in m.provider_visit_counts.collect()}
    assert counts["D1"] == 6


def test_the_visit_grain_has_a_row_per_visit_however_large_the_practice(spark, monkeypatch):
    from clinilake.operators import gold

    monkeypatch.setattr(gold, "ROWS_PER_PART", 2)
    providers, visits, claims, regions = edge_tables(spark)
    doubled = providers.unionByName(providers.where("provider_id = 'D1'").withColumn("specialty", F.lit("Other")))
    m = ClinicModel(doubled, visits, claims, regions)
    mart = m.gold_provider_performance
    expected = m.silver_patient_visits.select(*gold.PERFORMANCE_KEYS)
    assert sorted(map(tuple, mart.select(*gold.PERFORMANCE_KEYS).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert {r.total_visits for r in mart.where("provider_id = 'D1'").collect()} == {6}
    assert {r.total_visits for r in mart.where("provider_id is null").collect()} <= {0}
    from_visits = gold.gold_provider_performance(m.silver_patient_visits, m.silver_claims)
    assert sorted(map(tuple, from_visits.collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)


def test_paid_totals_agree_when_keys_are_unique(spark, model):
    from clinilake.operators import analytics

    rows = analytics.revenue_reconciliation(model.bronze_insurance_claims, {
        "gold_provider_revenue": model.gold_provider_revenue,
        "gold_region_revenue": model.gold_region_revenue,
        "gold_region_monthly": model.gold_region_monthly,
    }).collect()
    assert {r.source: (r.total_paid, r.agrees) for r in rows} == {
        "bronze_insurance_claims": (330.01, True),
        "gold_provider_revenue": (330.01, True),
        "gold_region_revenue": (330.01, True),
        "gold_region_monthly": (330.01, True),
    }


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from clinilake.plans import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, jobs.gold_region_monthly(spark, sf001).collect()), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_marts_from_claim_totals_equal_those_from_claims(spark):
    providers, visits, claims, regions = edge_tables(spark)
    # Repeated on purpose: a provider at one and at another region, a region, a visit at another place, a visit as it is.
    providers = providers.union(providers.where("provider_id = 'D1'").replace("Cardiology", "Oncology", ["specialty"]))
    providers = providers.union(providers.where("provider_id = 'D5'").replace("G1", "G2", ["region_id"]))
    regions = regions.union(regions.where("region_id = 'G2'").replace("Tier 3", "Tier 8", ["network_tier"]))
    visits = visits.union(visits.where("visit_id = 'E2'").replace("D1", "D4", ["provider_id"]))
    visits = visits.union(visits.where("visit_id in ('E4', 'E6')"))
    claims = claims.union(claims.where("visit_id in ('E1', 'EX')")).union(claims.replace("E5", None, ["visit_id"]))
    plain = ClinicModel(providers, visits, claims, regions)
    totals = silver.claim_totals(silver.claims_with_visits(claims, visits), plain.silver_providers, regions).persist()
    summed = ClinicModel(providers, visits, claims, regions, claim_totals=totals)
    for name, mart in plain.gold_marts().items():
        assert summed.gold_marts()[name].dtypes == mart.dtypes
        assert sorted(map(str, summed.gold_marts()[name].collect())) == sorted(map(str, mart.collect())), name
    # Only visits that may count in several groups keep their id.
    assert {row.visit_id for row in totals.collect()} == {None, "E1", "E2", "E4", "E7"}
