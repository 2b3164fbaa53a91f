"""Data checks: the declared rule set, planted faults, and the edge fixture's report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinilake.operators import history, quality
from clinilake.plans.model import ClinicModel
from clinilake.schemas import INSURANCE_CLAIMS
from tests.fixtures import edge_tables


def _relations(model: ClinicModel) -> dict:
    rel = {
        "bronze_providers": model.bronze_providers,
        "bronze_patient_visits": model.bronze_patient_visits,
        "bronze_insurance_claims": model.bronze_insurance_claims,
        "bronze_region_lookup": model.bronze_region_lookup,
    }
    rel.update(model.silver_relations())
    rel.update(model.gold_marts())
    roster = history.backfill_updated_at(model.bronze_providers)
    rel["provider_roster"] = history.scd2_initial(history.split_snapshot_source(roster)[0])
    return rel


def test_declared_rule_counts():
    rules = quality.DECLARED_RULES
    assert len(rules) == 67
    assert sum(r.severity == "error" for r in rules) == 54
    assert sum(r.severity == "warn" for r in rules) == 13
    assert len({(r.model, r.column, r.check) for r in rules}) == 67


def test_edge_fixture_report(spark):
    report = quality.quality_report(_relations(ClinicModel(*edge_tables(spark))), as_of="2026-01-01").collect()
    assert len(report) == 67
    status = {(r.model, r.column_name, r.check_name): (r.status, r.failures) for r in report}
    warned = {k for k, v in status.items() if v[0] == "warn"}
    failed = {k: v[1] for k, v in status.items() if v[0] == "fail"}
    assert warned == {
        ("bronze_insurance_claims", "payer_name", "accepted_values"),
        ("bronze_insurance_claims", "claim_status", "accepted_values"),
        ("bronze_region_lookup", "network_tier", "accepted_values"),
    }
    assert failed == {
        ("bronze_insurance_claims", "claim_date", "not_future_date"): 1,
        ("silver_claims", "claim_date", "not_future_date"): 1,
        ("silver_visit_claims", "claim_date", "not_future_date"): 1,
        ("silver_claims", "net_expected_amount", "non_negative"): 1,
        ("silver_claims", "discount_amount", "discount_within_billed"): 1,
        ("silver_visit_claims", "visit_id", "not_null"): 1,
        ("gold_provider_revenue", "provider_id", "not_null"): 2,
        ("gold_region_revenue", "region_id", "not_null"): 1,
        ("gold_region_monthly", "region_id", "not_null"): 2,
        ("gold_region_monthly", "collection_rate", "val_within_range"): 1,
    }
    assert sum(v[0] == "pass" for v in status.values()) == 54


def _claims(spark, rows):
    return spark.createDataFrame(rows, INSURANCE_CLAIMS)


# Made-up claims with one planted fault per row.
FAULTY = [
    ("C1", "V1", "Aetna", 10.0, 9.0, 9.0, 1.0, "Paid", "2025-01-01"),
    ("C1", "V1", "Aetna", 10.0, 9.0, 9.0, 1.0, "Paid", "2025-01-01"),
    ("C2", None, "aetna", -5.0, 0.0, 0.0, 0.0, "PAID", "2025-01-02"),
    ("C3", "V3", "Cigna", None, 0.0, -1.0, 0.0, "Pending", "2999-01-01"),
    ("C4", "V4", "Cigna", 0.0, 0.0, 0.0, 0.0, "Pending", "2026-01-01"),
    ("C5", "V5", None, 0.0, 0.0, 0.0, 0.0, None, None),
]


def test_each_check_kind_catches_its_fault(spark):
    df = _claims(spark, FAULTY)
    assert {r.claim_id: r.n_rows for r in quality.check_unique(df, "claim_id").collect()} == {"C1": 2}
    assert [r.claim_id for r in quality.check_not_null(df, "visit_id").collect()] == ["C2"]
    assert {r.payer_name for r in quality.check_accepted_values(df, "payer_name", ["Aetna", "Cigna"]).collect()} == {
        "aetna"
    }
    assert [r.claim_id for r in quality.check_non_negative(df, "billed_amount").collect()] == ["C2"]
    assert [r.claim_id for r in quality.check_not_future_date(df, "claim_date", "2026-01-01").collect()] == ["C3"]
    assert [r.claim_id for r in quality.check_within_range(df, "paid_amount", 0, 10).collect()] == ["C3"]


def test_one_sided_ranges_and_missing_bounds(spark):
    df = _claims(spark, FAULTY)
    assert {r.claim_id for r in quality.check_within_range(df, "billed_amount", min_value=0).collect()} == {"C2"}
    assert {r.claim_id for r in quality.check_within_range(df, "billed_amount", max_value=9).collect()} == {"C1"}
    with pytest.raises(ValueError):
        quality.check_within_range(df, "billed_amount")
    with pytest.raises(ValueError):
        quality.Rule("m", "c", "val_within_range")


def test_report_counts_values_for_unique_and_accepted_values(spark):
    df = _claims(spark, FAULTY)
    rules = [
        quality.Rule("claims", "claim_id", "unique"),
        quality.Rule("claims", "claim_status", "accepted_values", "warn", values=("Paid", "Pending")),
        quality.Rule("claims", "visit_id", "not_null"),
        quality.Rule("claims", "paid_amount", "non_negative"),
        quality.Rule("claims", "claim_date", "not_future_date"),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status)
           for r in quality.quality_report({"claims": df}, rules, as_of="2026-01-01").collect()}
    assert got == {
        ("claim_id", "unique"): (1, "fail"),
        ("claim_status", "accepted_values"): (1, "warn"),
        ("visit_id", "not_null"): (1, "fail"),
        ("paid_amount", "non_negative"): (1, "fail"),
        ("claim_date", "not_future_date"): (1, "fail"),
    }


def test_missing_and_negative_columns_are_listed_in_order(spark):
    df = _claims(spark, FAULTY)
    missing = {r.claim_id: r.missing for r in quality.rows_missing(
        df, ["claim_id", "visit_id", "billed_amount"], ["claim_id"]).collect()}
    assert missing == {"C2": ["visit_id"], "C3": ["billed_amount"]}
    neg = {r.claim_id: r.negative_columns for r in quality.rows_negative(
        df, ["billed_amount", "paid_amount"], ["claim_id"]).collect()}
    assert neg == {"C2": ["billed_amount"], "C3": ["paid_amount"]}


def test_raise_on_errors(spark):
    report = quality.quality_report({"claims": _claims(spark, FAULTY)},
                                    [quality.Rule("claims", "visit_id", "not_null")])
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_errors(report.where(F.col("status") == "fail").collect())


def test_empty_input_passes(spark):
    df = _claims(spark, [])
    report = quality.quality_report({"claims": df}, [quality.Rule("claims", "claim_id", "unique"),
                                                     quality.Rule("claims", "visit_id", "not_null")]).collect()
    assert {r.status for r in report} == {"pass"}
