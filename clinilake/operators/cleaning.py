"""Claims, visits and specialties with one row per key and one spelling per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.schemas import CLAIM_STATUSES, INSURANCE_CLAIMS, PATIENT_VISITS, PAYER_NAMES, VISIT_STATUSES, VISIT_TYPES


def standard_label(column: str, accepted: list[str]) -> Column:
    """The accepted label that equals the recorded one but for case, spaces and hyphens, else the recorded one."""
    plain = F.lower(F.translate(column, " -", ""))
    labels = [F.when(plain == label.translate({32: None, 45: None}).lower(), F.lit(label)) for label in accepted]
    return F.coalesce(*labels, F.col(column)).alias(column)


def _with_labels(df: DataFrame, labels: dict[str, Column], columns: list[str]) -> DataFrame:
    return df.select(*[labels.get(name, F.col(name)) for name in columns])


def clean_insurance_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id with standard payer and status labels; rows that share a claim_id are copies."""
    labels = {"payer_name": standard_label("payer_name", PAYER_NAMES), "claim_status": standard_label("claim_status", CLAIM_STATUSES)}
    return _with_labels(claims.dropDuplicates(["claim_id"]), labels, INSURANCE_CLAIMS.names)


def clean_patient_visits(visits: DataFrame) -> DataFrame:
    """The latest export of each visit, with standard labels and diagnosis codes.

    The latest row has the greatest created_at; further columns break ties, so that the
    choice does not depend on the order of rows. NULL is lower than any text.
    """
    order = ["created_at", "visit_status", "visit_date", "region_id", "provider_id", "patient_id", "visit_type", "diagnosis_code"]
    latest = visits.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(F.max(F.struct(*order)).alias("row"))
    labels = {
        "visit_type": standard_label("visit_type", VISIT_TYPES),
        "visit_status": standard_label("visit_status", VISIT_STATUSES),
        "diagnosis_code": F.upper(F.trim("diagnosis_code")).alias("diagnosis_code"),
    }
    return _with_labels(latest.select("visit_id", "row.*"), labels, PATIENT_VISITS.names)


def provider_specialty_cleanup(providers: DataFrame) -> DataFrame:
    """Per provider row: its specialty, the most frequent spelling of it, and whether the two differ.

    Spellings of one specialty differ in case or trailing spaces only. They are counted once
    per spelling before they are compared, so a common specialty is no hot group.
    """
    name = F.lower(F.rtrim("specialty"))
    recorded = providers.where(F.col("specialty").isNotNull()).groupBy("specialty").count()
    trimmed = recorded.groupBy(name.alias("name"), F.rtrim("specialty").alias("spelling")).agg(
        F.sum("count").alias("rows"), F.count("*").alias("spellings")
    )
    canonical = trimmed.groupBy("name").agg(
        F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("canonical_specialty"), F.sum("spellings").alias("spellings")
    )
    return providers.select("provider_id", "specialty", name.alias("name")).join(canonical, "name", "left").select(
        "provider_id", "specialty", "canonical_specialty",
        F.coalesce("spellings", F.lit(0).cast("long")).alias("spellings"),
        F.coalesce(F.col("specialty") != F.col("canonical_specialty"), F.lit(False)).alias("to_change"),
    )
