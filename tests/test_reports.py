"""Reports on a few rows, against results worked out by hand.

All ids, names and amounts are made up for the tests.  Visit V1 and claim C1 are sent
twice, so joins of the two count C1 four times and C2 twice.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clinilake.operators import analytics, history, quality, silver
from clinilake.schemas import CLAIM_STATUSES, INSURANCE_CLAIMS, PATIENT_VISITS, PROVIDERS, REGION_LOOKUP, ROSTER_CHANGES
from tests.compare import assert_same_bag, rows_of_spark

REGIONS = [("A", "North", "WA", "UTC", "Tier 1"), ("B", "South", "TX", "UTC", "Tier 2")]

PROVIDER_ROWS = [
    ("P1", "N1", "Cardiology", "1", "A", "2020-01-01", True),
    ("P2", "N2", "Neurology", "2", "B", "2020-01-01", True),
    ("P3", "N3", "neurology ", "3", "a", "2020-01-01", True),
    ("P4", "N4", None, None, None, None, None),
]


def _visit(visit_id, patient, provider, region, date, kind, diagnosis, status, created=None):
    return (visit_id, patient, provider, region, date, kind, diagnosis, status, created or (date and f"{date}T00:00:00"))


VISITS = [
    _visit("V1", "PT1", "P1", "A", "2025-01-10", "Follow-Up", "D1", "Completed"),
    _visit("V1", "PT1", "P1", "A", "2025-01-10", "Follow-Up", "D1", "Completed"),
    _visit("V2", "PT1", "P2", "A", "2025-01-20", "Telehealth", "D1", "No-Show"),
    _visit("V3", "PT2", "P1", "A", "2025-02-05", "telehealth", None, "Completed"),
    _visit("V4", "PT2", "P9", "B", "2025-02-06", "New Patient", "D2", "Completed"),
    _visit("V5", "PT3", None, None, None, "Urgent Care", "D2", "No Show"),
    _visit("V6", "PT4", "P2", "B", "2025-03-01", "Follow-Up", "D3", "Completed"),
    _visit(None, "PT1", "P1", "A", "2025-02-07", "Follow-Up", "D1", "Completed"),
]

CLAIMS = [
    ("C1", "V1", "Aetna", 100.0, 90.0, 0.0, 10.0, "Denied", "2025-01-12"),
    ("C1", "V1", "Aetna", 100.0, 90.0, 0.0, 10.0, "Denied", "2025-01-12"),
    ("C2", "V1", "Cigna", 100.0, 90.0, 90.0, 10.0, "Paid", "2025-01-20"),
    ("C3", "V2", "Aetna", 200.1, 180.05, 100.02, 20.05, "Partially Paid", "2025-02-01"),
    ("C4", "V3", "Aetna", 50.0, 50.0, 0.0, 0.0, "Pending", "2025-12-02"),
    ("C5", "V8", "aetna", 40.0, 40.0, 0.0, None, "Denied", "2025-03-01"),
    ("C6", None, "Cigna", 30.0, 30.0, 0.0, 0.0, "denied", None),
    ("C7", "V4", "Medicare", 10.0, 10.0, 0.0, 0.0, "Pending", "2025-12-03"),
]


class Tables:
    def __init__(self, spark):
        self.regions = spark.createDataFrame(REGIONS, REGION_LOOKUP)
        self.providers = spark.createDataFrame(PROVIDER_ROWS, PROVIDERS)
        self.visits = spark.createDataFrame(VISITS, PATIENT_VISITS)
        self.claims = spark.createDataFrame(CLAIMS, INSURANCE_CLAIMS)
        self.enriched_visits = silver.silver_patient_visits(
            self.visits, silver.silver_providers(self.providers, self.regions))
        self.enriched_claims = silver.silver_claims(self.claims, self.enriched_visits)
        self.visit_claims = silver.silver_visit_claims(self.claims, self.visits, self.providers, self.regions)


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark)


def _day(text):
    return dt.date.fromisoformat(text)


JAN, FEB, MAR, DEC = (_day(f"2025-{month}-01") for month in ("01", "02", "03", "12"))

REPORTS = {
    "payer_denial_summary": (
        lambda t: analytics.payer_denial_summary(t.claims),
        [("Aetna", 4, 2, 0.5, 450.1, 100.02), ("Cigna", 2, 0, 0.0, 130.0, 90.0),
         ("aetna", 1, 1, 1.0, 40.0, 0.0), ("Medicare", 1, 0, 0.0, 10.0, 0.0)],
    ),
    "stuck_pending_claims": (
        lambda t: analytics.stuck_pending_claims(t.claims, "2026-01-01", 30),
        [("C4", "V3", "Aetna", 50.0, _day("2025-12-02"), 30)],
    ),
    "under_collected_claims": (
        lambda t: analytics.under_collected_claims(t.claims),
        [("C3", "Aetna", "Partially Paid", 180.05, 100.02, 80.03)],
    ),
    "provider_no_show_rates": (
        lambda t: analytics.provider_no_show_rates(t.visits),
        [("P1", 4, 0, 0.0), ("P2", 2, 1, 0.5), ("P9", 1, 0, 0.0), (None, 1, 0, 0.0)],
    ),
    "resubmitted_visits": (
        lambda t: analytics.resubmitted_visits(t.claims),
        [("V1", 2, ("C1", "C2"), 90.0)],
    ),
    "orphan_claims": (
        lambda t: analytics.orphan_claims(t.claims, t.visits),
        [("C5", "V8", "aetna", 40.0, "2025-03-01"), ("C6", None, "Cigna", 30.0, None)],
    ),
    "visits_unknown_provider": (
        lambda t: analytics.visits_unknown_provider(t.visits, t.providers),
        [("V4", "P9", "2025-02-06", "Completed"), ("V5", None, None, "No Show")],
    ),
    "providers_unknown_region": (
        lambda t: analytics.providers_unknown_region(t.providers, t.regions),
        [("P3", "N3", "a"), ("P4", "N4", None)],
    ),
    "cross_region_visits": (
        lambda t: analytics.cross_region_visits(t.visits, t.providers),
        [("V2", "P2", "A", "B")],
    ),
    "region_payer_revenue": (
        lambda t: analytics.region_payer_revenue(t.visit_claims),
        [("A", "North", "Aetna", 3, 650.1, 100.02, 60.05, 1034.17), ("A", "North", "Cigna", 1, 200.0, 180.0, 20.0, 1949.2),
         ("B", "South", "Medicare", 1, 10.0, 0.0, 0.0, 0.0), (None, None, "aetna", 0, 40.0, 0.0, None, None),
         (None, None, "Cigna", 0, 30.0, 0.0, 0.0, 0.0)],
    ),
    "provider_monthly_revenue": (
        lambda t: analytics.provider_monthly_revenue(t.enriched_claims),
        [("P1", JAN, 6, 1, 600.0, 180.0, 0.3), ("P2", JAN, 1, 1, 200.1, 100.02, 0.4999), ("P1", FEB, 1, 1, 50.0, 0.0, 0.0),
         ("P9", FEB, 1, 1, 10.0, 0.0, 0.0), (None, None, 2, 1, 70.0, 0.0, 0.0)],
    ),
    "specialty_performance": (
        lambda t: analytics.specialty_performance(t.enriched_visits, t.enriched_claims),
        [("Cardiology", 4, 4, 7, 4, 0.5714), ("Neurology", 2, 1, 1, 0, 0.0), (None, 2, 1, 3, 1, 0.3333)],
    ),
    "claim_lag_by_payer": (
        lambda t: analytics.claim_lag_by_payer(t.enriched_claims),
        [("Aetna", 6, 2, 300, 320 / 6), ("Cigna", 2, 10, 10, 10.0), ("Medicare", 1, 300, 300, 300.0)],
    ),
    "repeat_patients": (
        lambda t: analytics.repeat_patients(t.visits),
        [("PT1", 2, 2, _day("2025-01-10"), _day("2025-01-20")), ("PT2", 2, 2, _day("2025-02-05"), _day("2025-02-06"))],
    ),
    "diagnosis_monthly_mix": (
        lambda t: analytics.diagnosis_monthly_mix(t.visits),
        [(JAN, "D1", 2, 1.0), (FEB, None, 1, 0.5), (FEB, "D2", 1, 0.5), (MAR, "D3", 1, 1.0)],
    ),
    "visit_type_revenue_pivot": (
        lambda t: analytics.visit_type_revenue_pivot(t.visit_claims),
        [("A", 0.0, 180.0, 0.0, 0.0, 100.02, 0.0), ("B", *[0.0] * 6), (None, *[0.0] * 6)],
    ),
    "claim_status_monthly": (
        lambda t: analytics.claim_status_monthly(t.claims),
        [(JAN, "Denied", 1, 100.0), (JAN, "Paid", 1, 100.0), (FEB, "Partially Paid", 1, 200.1), (DEC, "Pending", 2, 60.0),
         (MAR, "Denied", 1, 40.0), (None, "denied", 1, 30.0)],
    ),
    "denials_by_diagnosis": (
        lambda t: analytics.denials_by_diagnosis(t.claims, t.visits),
        [("D1", 7, 4, 0.5714), (None, 3, 1, 0.3333), ("D2", 1, 0, 0.0)],
    ),
    "unbilled_completed_visits": (
        lambda t: analytics.unbilled_completed_visits(t.visits, t.claims),
        [("V6", "PT4", "P2", "2025-03-01")],
    ),
    "timely_filing_violations": (
        lambda t: analytics.timely_filing_violations(t.claims, t.visits, 90),
        [("C4", "V3", "Aetna", _day("2025-02-05"), _day("2025-12-02"), 300),
         ("C7", "V4", "Medicare", _day("2025-02-06"), _day("2025-12-03"), 300)],
    ),
    "denial_recovery": (
        lambda t: analytics.denial_recovery(t.claims),
        [("Aetna", 1, 1, 1.0), ("aetna", 1, 0, 0.0)],
    ),
    "payer_name_variants": (
        lambda t: analytics.payer_name_variants(t.claims),
        [("aetna", "Aetna", 4, 450.1, 100.02, True, 2), ("aetna", "aetna", 1, 40.0, 0.0, False, 2),
         ("cigna", "Cigna", 2, 130.0, 90.0, True, 1), ("medicare", "Medicare", 1, 10.0, 0.0, True, 1)],
    ),
    "unaccepted_values": (
        lambda t: quality.unaccepted_values({"claims": t.claims}, [("claims", "claim_status", CLAIM_STATUSES)]),
        [("claims", "claim_status", "denied", 1)],
    ),
    "future_dated_records": (
        lambda t: quality.future_dated_records({"claims": t.claims}, _day("2025-12-02"), [("claims", "claim_date", "claim_id")]),
        [("claims", "claim_date", "C7", _day("2025-12-03"))],
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report(t, name):
    report, expected = REPORTS[name]
    df = report(t)
    assert_same_bag(rows_of_spark(df), expected, df.columns, rel_tol=1e-12)


def test_collection_rates_are_compared_with_the_month_recorded_before(spark):
    mart = spark.createDataFrame(
        [("A", "North", "Tier 1", MAR, 0.25), ("A", "North", "Tier 1", JAN, 0.5), ("A", "North", "Tier 1", None, 0.9),
         ("B", "South", "Tier 2", MAR, None)],
        "region_id string, region_name string, network_tier string, revenue_month date, collection_rate double",
    )
    assert_same_bag(rows_of_spark(analytics.region_collection_trend(mart)), [
        ("A", "North", "Tier 1", JAN, 0.5, None, None, None),
        ("A", "North", "Tier 1", MAR, 0.25, JAN, 0.5, -0.25),
        ("B", "South", "Tier 2", MAR, None, None, None, None),
    ])


def test_top_providers_break_ties_by_id_and_rank_missing_revenue_last(spark):
    mart = spark.createDataFrame(
        [("P2", "N2", "X", "A", 1, 10.0), ("P1", "N1", "X", "A", 1, 10.0), ("P3", "N3", "X", "A", 1, None), ("P4", "N4", "X", None, 0, 5.0)],
        "provider_id string, provider_name string, specialty string, region_id string, tier_priority int, revenue_realized_in_cedis double",
    )
    assert_same_bag(rows_of_spark(analytics.top_providers_per_region(mart, 2)), [
        ("A", 1, "P1", "N1", 1, 10.0), ("A", 2, "P2", "N2", 1, 10.0), (None, 1, "P4", "N4", 0, 5.0),
    ])


def test_repeated_provider_ids_count_rows_and_versions(spark):
    moved = ("P2", "N2", "Neurology", "2", "A", "2020-01-01", True)
    providers = spark.createDataFrame([*PROVIDER_ROWS, PROVIDER_ROWS[0], moved], PROVIDERS)
    assert_same_bag(rows_of_spark(quality.duplicate_provider_ids(providers)), [("P1", 2, 1), ("P2", 2, 2)])


def test_visits_exported_with_another_status_show_the_latest(spark):
    later = _visit("V2", "PT1", "P2", "A", "2025-01-20", "Telehealth", "D1", "Completed", "2025-01-21T00:00:00")
    visits = spark.createDataFrame([later, *VISITS], PATIENT_VISITS)
    assert rows_of_spark(analytics.visit_reexport_conflicts(visits)) == [
        ("V2", 2, ("Completed", "No-Show"), "Completed", "2025-01-21T00:00:00")]


def test_roster_changes_are_refused_for_the_first_reason(spark, t):
    now = dt.datetime(2025, 5, 1)
    changes = [(1, "P1", "Surgery", None, None, now), (1, "P1", "Surgery", None, None, now), (2, "P9", "Surgery", None, None, None),
               (3, "P1", None, None, None, None), (4, "P1", None, None, None, now)]
    df = history.classify_changes(spark.createDataFrame(changes, ROSTER_CHANGES), t.providers)
    assert sorted((r.change_seq, r.accepted, r.reason) for r in df.collect()) == [
        (1, True, None), (2, False, "unknown_provider"), (3, False, "missing_updated_at"), (4, False, "no_change")]


def test_revenue_goes_to_the_region_at_the_time_of_the_visit(spark, t):
    moved = dt.datetime(2025, 2, 1)
    versions = spark.createDataFrame(
        [("P1", "A", dt.datetime(2020, 1, 1), moved), ("P1", "B", moved, None)],
        "provider_id string, region_id string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz",
    )
    assert_same_bag(rows_of_spark(history.region_at_visit_time(t.claims, t.visits, versions)), [
        ("A", 6, 1, 600.0, 180.0), ("B", 1, 1, 50.0, 0.0), (None, 4, 3, 280.1, 100.02)])
