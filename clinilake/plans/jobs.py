"""Jobs over a folder of raw exports: ``job(spark, source_dir) -> DataFrame``.

Each job reads the exports it needs from ``source_dir`` (one Parquet file
per table) and returns the DataFrame it computes, unevaluated.  Jobs that
store tables in a target are in :mod:`clinilake.plans.runs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinilake.operators import analytics, approx, billing, cleaning, history, patients, quality
from clinilake.plans.model import ClinicModel
from clinilake.sources.tables import ClinicSources, read_export

# As-of date of the date checks and reports, and instant of the point-in-time roster.
AS_OF = analytics.AS_OF
ROSTER_AS_OF = "2025-07-01 00:00:00"
# Last day whose visits and claims the month-end reports count.
VALUED_ON = dt.date(2025, 12, 31)


def _model(spark: SparkSession, source_dir: str) -> ClinicModel:
    return ClinicModel.from_sources(ClinicSources.load(spark, source_dir, with_changes=False))


# -- bronze -----------------------------------------------------------------
def bronze_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).bronze_providers


def bronze_patient_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).bronze_patient_visits


def bronze_insurance_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).bronze_insurance_claims


def bronze_region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).bronze_region_lookup


# -- silver -----------------------------------------------------------------
def silver_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).silver_providers


def silver_provider_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).silver_provider_roster


def silver_patient_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).silver_patient_visits


def silver_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).silver_claims


def silver_visit_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).silver_visit_claims


# -- gold -------------------------------------------------------------------
def provider_visit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).provider_visit_counts


def provider_claim_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).provider_claim_totals


def gold_provider_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).gold_provider_performance


def gold_provider_performance_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).gold_provider_performance_dedup


def gold_provider_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).gold_provider_revenue


def gold_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).gold_region_revenue


def gold_region_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).gold_region_monthly


# -- reports over bronze, silver and gold -------------------------------------


def payer_denial_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payer_denial_summary(_model(spark, source_dir).bronze_insurance_claims)


def stuck_pending_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stuck_pending_claims(_model(spark, source_dir).bronze_insurance_claims, AS_OF, 30)


def under_collected_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.under_collected_claims(_model(spark, source_dir).bronze_insurance_claims)


def provider_no_show_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.provider_no_show_rates(_model(spark, source_dir).bronze_patient_visits)


def resubmitted_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.resubmitted_visits(_model(spark, source_dir).bronze_insurance_claims)


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.orphan_claims(m.bronze_insurance_claims, m.bronze_patient_visits)


def visits_unknown_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.visits_unknown_provider(m.bronze_patient_visits, m.bronze_providers)


def providers_unknown_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.providers_unknown_region(m.bronze_providers, m.bronze_region_lookup)


def cross_region_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.cross_region_visits(m.bronze_patient_visits, m.bronze_providers)


def region_payer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.region_payer_revenue(_model(spark, source_dir).silver_visit_claims)


def provider_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.provider_monthly_revenue(_model(spark, source_dir).silver_claims)


def specialty_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.specialty_performance(m.silver_patient_visits, m.silver_claims)


def claim_lag_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.claim_lag_by_payer(_model(spark, source_dir).silver_claims)


def claim_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.claim_lag_quantiles(_model(spark, source_dir).silver_claims)


def repeat_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_patients(_model(spark, source_dir).bronze_patient_visits)


def diagnosis_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.diagnosis_monthly_mix(_model(spark, source_dir).bronze_patient_visits)


def visit_type_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.visit_type_revenue_pivot(_model(spark, source_dir).silver_visit_claims)


def region_collection_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = _model(spark, source_dir).gold_region_monthly
    return analytics.region_collection_trend(mart)


def claim_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.claim_status_monthly(_model(spark, source_dir).bronze_insurance_claims)


def denials_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.denials_by_diagnosis(m.bronze_insurance_claims, m.bronze_patient_visits)


def unbilled_completed_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.unbilled_completed_visits(m.bronze_patient_visits, m.bronze_insurance_claims)


def timely_filing_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.timely_filing_violations(m.bronze_insurance_claims, m.bronze_patient_visits, 90)


def denial_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.denial_recovery(_model(spark, source_dir).bronze_insurance_claims)


def top_providers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = _model(spark, source_dir).gold_provider_revenue
    return analytics.top_providers_per_region(mart, 5)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.revenue_reconciliation(
        m.bronze_insurance_claims,
        {
            "gold_provider_revenue": m.gold_provider_revenue,
            "gold_region_revenue": m.gold_region_revenue,
            "gold_region_monthly": m.gold_region_monthly,
        },
    )


def distinct_patients_by_region_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.distinct_patients_by_region_approx(_model(spark, source_dir).bronze_patient_visits)


def region_monthly_visits_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.region_monthly_visits_approx(_model(spark, source_dir).silver_claims)


def frequent_diagnoses_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_diagnoses_approx(_model(spark, source_dir).bronze_patient_visits, 0.05)


# -- cleaned tables and month-end billing ---------------------------------------
def clean_insurance_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_insurance_claims(_model(spark, source_dir).bronze_insurance_claims)


def clean_patient_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_patient_visits(_model(spark, source_dir).bronze_patient_visits)


def provider_specialty_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.provider_specialty_cleanup(_model(spark, source_dir).bronze_providers)


def claim_reversal_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    adjustments = read_export(spark, source_dir, "claim_adjustments")
    return billing.claim_reversal_pairs(_model(spark, source_dir).bronze_insurance_claims, adjustments)


def claims_run_off_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    claims, visits = clean_insurance_claims(spark, source_dir), clean_patient_visits(spark, source_dir)
    return billing.claims_run_off_triangle(claims, visits, VALUED_ON)


def month_end_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.month_end_accrual(claims_run_off_triangle(spark, source_dir))


def visit_billing_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = _model(spark, source_dir).bronze_insurance_claims
    both = claims.unionByName(read_export(spark, source_dir, "claim_adjustments"), allowMissingColumns=True)
    return billing.visit_billing_outcomes(
        clean_patient_visits(spark, source_dir), cleaning.clean_insurance_claims(both), claim_reversal_pairs(spark, source_dir)
    )


def patient_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_retention(clean_patient_visits(spark, source_dir), VALUED_ON)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    claims, visits = clean_insurance_claims(spark, source_dir), clean_patient_visits(spark, source_dir)
    return billing.revenue_restatement(_model(spark, source_dir).silver_visit_claims, claims, visits)


# -- data checks ------------------------------------------------------------
def _relations(m: ClinicModel) -> dict[str, DataFrame]:
    rel = {
        "bronze_providers": m.bronze_providers,
        "bronze_patient_visits": m.bronze_patient_visits,
        "bronze_insurance_claims": m.bronze_insurance_claims,
        "bronze_region_lookup": m.bronze_region_lookup,
    }
    rel.update(m.silver_relations())
    rel.update(m.gold_marts())
    return rel


def duplicate_visit_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_ids(_model(spark, source_dir).bronze_patient_visits, "visit_id")


def duplicate_claim_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_ids(_model(spark, source_dir).bronze_insurance_claims, "claim_id")


def duplicate_provider_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_provider_ids(_model(spark, source_dir).bronze_providers)


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unaccepted_values(_relations(_model(spark, source_dir)))


def visits_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["visit_id", "patient_id", "provider_id", "region_id", "visit_date"]
    return quality.rows_missing(_model(spark, source_dir).bronze_patient_visits, cols, cols)


def claims_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["claim_id", "visit_id", "billed_amount"]
    return quality.rows_missing(_model(spark, source_dir).bronze_insurance_claims, cols, cols)


def negative_claim_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    amounts = ["billed_amount", "allowed_amount", "paid_amount", "discount_amount"]
    return quality.rows_negative(
        _model(spark, source_dir).bronze_insurance_claims, amounts, ["claim_id", "visit_id", *amounts]
    )


def future_dated_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.future_dated_records(_relations(_model(spark, source_dir)), AS_OF)


def discount_over_billed_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_discount_within_billed(_model(spark, source_dir).silver_claims)


def collection_rate_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = _model(spark, source_dir).gold_region_monthly
    return quality.check_within_range(mart, "collection_rate", 0, 1).select(
        "region_id", "region_name", "network_tier", "revenue_month", "collection_rate"
    )


# -- roster history -----------------------------------------------------------
def _roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.backfill_updated_at(read_export(spark, source_dir, "providers"))


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "roster_changes")


def _replayed(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, _ = history.split_snapshot_source(_roster(spark, source_dir))
    return history.replay_roster_changes(clean, _changes(spark, source_dir))


def roster_history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.roster_as_of(_replayed(spark, source_dir), ROSTER_AS_OF)


def roster_history_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history_checks(_replayed(spark, source_dir))


def region_revenue_at_visit_time(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return history.region_at_visit_time(
        m.bronze_insurance_claims, m.bronze_patient_visits, _replayed(spark, source_dir)
    )


def payer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payer_name_variants(_model(spark, source_dir).bronze_insurance_claims)


def visit_reexport_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.visit_reexport_conflicts(_model(spark, source_dir).bronze_patient_visits)
