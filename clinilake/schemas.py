"""Declared schemas of the raw exports and the value domains the checks use."""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("npi_number", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("hire_date", T.StringType()),
        T.StructField("active_flag", T.BooleanType()),
    ]
)

PATIENT_VISITS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "visit_id",
            "patient_id",
            "provider_id",
            "region_id",
            "visit_date",
            "visit_type",
            "diagnosis_code",
            "visit_status",
            "created_at",
        )
    ]
)

INSURANCE_CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("payer_name", T.StringType()),
        T.StructField("billed_amount", T.DoubleType()),
        T.StructField("allowed_amount", T.DoubleType()),
        T.StructField("paid_amount", T.DoubleType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("claim_status", T.StringType()),
        T.StructField("claim_date", T.StringType()),
    ]
)

REGION_LOOKUP = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("region_id", "region_name", "state", "timezone", "network_tier")
    ]
)

ROSTER_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("active_flag", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ROSTER_DELIVERIES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

RAW_TABLES = {
    "providers": PROVIDERS,
    "patient_visits": PATIENT_VISITS,
    "insurance_claims": INSURANCE_CLAIMS,
    "region_lookup": REGION_LOOKUP,
    "roster_changes": ROSTER_CHANGES,
    "roster_deliveries": ROSTER_DELIVERIES,
    "claim_adjustments": INSURANCE_CLAIMS,
}

# Columns of a roster history version: the eight roster columns and the
# four validity columns of a Type 2 snapshot.
ROSTER_COLUMNS = [
    "provider_id",
    "provider_name",
    "specialty",
    "npi_number",
    "region_id",
    "hire_date",
    "active_flag",
    "updated_at",
]
HISTORY_COLUMNS = ROSTER_COLUMNS + [
    "dbt_scd_id",
    "dbt_updated_at",
    "dbt_valid_from",
    "dbt_valid_to",
]

# Accepted values declared for the categorical columns.
VISIT_TYPES = ["New Patient", "Follow-Up", "Annual Physical", "Urgent Care", "Telehealth"]
VISIT_STATUSES = ["Completed", "No-Show", "Cancelled"]
PAYER_NAMES = ["Aetna", "BlueCross BlueShield", "UnitedHealthcare", "Cigna", "Medicare", "Medicaid"]
CLAIM_STATUSES = ["Paid", "Pending", "Denied", "Partially Paid"]
NETWORK_TIERS = ["Tier 1", "Tier 2", "Tier 3"]
TIER_PRIORITIES = [0, 1, 2, 3]
