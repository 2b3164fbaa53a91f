"""Plain SQL statements of what some jobs compute, over the raw tables.

Each ``<job>.sql`` states the result of the job of the same name as one
DuckDB-dialect query over the raw tables registered as views under their
own names (providers, patient_visits, insurance_claims, region_lookup,
roster_changes).  The test suite runs them in DuckDB and compares the
answers with the Spark jobs.  Money is summed in integer cents so that the
comparison is exact.
"""

from __future__ import annotations

from importlib import resources

#: Jobs that reach the result of another job by storing, streaming or merging.
SAME_RESULT = {
    "nightly_full_run": "quality_report",
    "region_seed_load": "bronze_region_lookup",
    "roster_snapshot_run": "roster_snapshot_merge",
    "streaming_claims_landing": "bronze_insurance_claims",
    "streaming_provider_visit_counts": "provider_visit_counts",
    "streaming_region_monthly": "incremental_region_monthly_upsert",
}


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted([*files, *SAME_RESULT])


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{SAME_RESULT.get(name, name)}.sql").read_text(encoding="utf-8")
