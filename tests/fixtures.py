"""Small hand-built tables that pin the join, rounding and NULL traps.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

from clinilake.schemas import INSURANCE_CLAIMS, PATIENT_VISITS, PROVIDERS, REGION_LOOKUP

REGIONS = [
    ("G1", "Harbor", "WA", "America/Los_Angeles", "Tier 1"),
    ("G2", "Prairie", "KS", "America/Chicago", "Tier 3"),
    ("G3", "Summit", "CO", "America/Denver", "Tier 9"),
]

PROVIDERS_ROWS = [
    ("D1", "N1", "Cardiology", "1000000001", "G1", "2020-01-01", True),
    ("D2", "N2", "Pediatrics", "1000000002", "G2", "2020-01-01", True),
    ("D3", "N3", "Neurology", "1000000003", "GX", "2020-01-01", True),
    ("D4", "N4", "Oncology", "1000000004", "G3", "2020-01-01", True),
    ("D5", "N5", "Cardiology", "1000000005", "G1", "2020-01-01", True),
]


def _visit(visit_id, provider_id, region_id, visit_date, status):
    return (visit_id, "PT1", provider_id, region_id, visit_date, "Follow-Up", "Z00", status, f"{visit_date}T00:00:00")


VISITS = [
    _visit("E1", "D1", "G1", "2025-01-10", "Completed"),
    _visit("E2", "D1", "G3", "2025-01-31", "Completed"),
    _visit("E3", "D1", "G1", "2025-02-01", "No-Show"),
    _visit("E4", "D2", "G2", "2025-02-14", "Cancelled"),
    _visit("E5", "D3", "GX", "2025-02-20", "Completed"),
    _visit("E6", "D5", "G1", "2025-03-03", "Completed"),
    _visit("E7", "DX", "G2", "2025-03-09", "Completed"),
]

CLAIMS = [
    ("K1", "E1", "Aetna", 100.0, 90.0, 0.0, 10.0, "Denied", "2025-01-12"),
    ("K2", "E1", "Aetna", 100.0, 90.0, 90.0, 10.0, "Paid", "2025-01-25"),
    ("K3", "E2", "Cigna", 200.0, 180.0, 110.01, 20.0, "Partially Paid", "2025-02-03"),
    ("K4", "E4", "Medicare", 0.0, 0.0, 0.0, 0.0, "Pending", "2025-02-15"),
    ("K5", "E5", "Medicaid", 50.0, 0.0, 0.0, 60.0, "denied", "2025-02-22"),
    ("K6", "E7", "Cigna", 80.0, 80.0, 80.0, 0.0, "Paid", "2025-03-10"),
    ("K7", "EX", "Acme", 40.0, 40.0, 50.0, None, None, "2999-01-01"),
]


def edge_tables(spark):
    """(providers, visits, claims, regions) of the edge fixture."""
    return (
        spark.createDataFrame(PROVIDERS_ROWS, PROVIDERS),
        spark.createDataFrame(VISITS, PATIENT_VISITS),
        spark.createDataFrame(CLAIMS, INSURANCE_CLAIMS),
        spark.createDataFrame(REGIONS, REGION_LOOKUP),
    )
