"""Bronze layer: stored copies of the raw tables.

Bronze keeps every raw row and column as landed -- repeats, NULL ids,
dirty labels -- so that the checks downstream can see the faults.  Columns
added to a raw table later (such as ``updated_at``) pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REGION_COLUMNS = ["region_id", "region_name", "state", "timezone", "network_tier"]


def bronze_providers(raw: DataFrame) -> DataFrame:
    """All provider rows and columns, including columns added later."""
    return raw.select("*")


def bronze_patient_visits(raw: DataFrame) -> DataFrame:
    """All visit rows and columns as landed."""
    return raw.select("*")


def bronze_insurance_claims(raw: DataFrame) -> DataFrame:
    """All claim rows and columns as landed."""
    return raw.select("*")


def bronze_region_lookup(raw: DataFrame) -> DataFrame:
    """The region lookup restricted to exactly its five columns, in order."""
    return raw.select(*REGION_COLUMNS)
