"""SELECT statements of the published silver views.

A view is kept as text over the names of the bronze and silver views of its target, so it
reads whatever version of the bronze tables is current when it is queried.  The relations
are those of :mod:`clinilake.operators.silver`.
"""

SILVER_VIEWS = {
    "silver_providers": """
        SELECT p.provider_id, p.provider_name, p.specialty, p.npi_number, p.region_id,
               r.region_name, r.state, r.timezone, r.network_tier, p.hire_date, p.active_flag
        FROM {bronze_providers} p
        LEFT JOIN {bronze_region_lookup} r ON p.region_id = r.region_id""",
    "silver_provider_roster": """
        SELECT p.provider_id, p.provider_name, p.specialty, r.region_id,
               r.region_name, r.state, r.network_tier, p.npi_number
        FROM {bronze_providers} p
        LEFT JOIN {bronze_region_lookup} r ON p.region_id = r.region_id""",
    "silver_patient_visits": """
        SELECT v.visit_id, v.patient_id, v.provider_id, p.provider_name, p.specialty, p.npi_number,
               p.region_id, p.region_name, p.state, p.timezone, p.network_tier,
               v.visit_date, v.visit_type, v.diagnosis_code, v.visit_status, v.created_at
        FROM {bronze_patient_visits} v
        LEFT JOIN {silver_providers} p ON v.provider_id = p.provider_id""",
    "silver_claims": """
        SELECT c.claim_id, c.visit_id, v.provider_id, p.provider_name, p.specialty, p.region_id,
               p.region_name, p.network_tier, v.visit_date, c.payer_name, c.billed_amount,
               c.allowed_amount, c.paid_amount, c.discount_amount, c.claim_status, c.claim_date,
               c.claim_status = 'Denied' AS is_denied,
               (floor(c.billed_amount * 100D + 0.5D) - floor(c.discount_amount * 100D + 0.5D)) / 100D
                   AS net_expected_amount
        FROM {bronze_insurance_claims} c
        LEFT JOIN {bronze_patient_visits} v ON c.visit_id = v.visit_id
        LEFT JOIN {silver_providers} p ON v.provider_id = p.provider_id""",
    "silver_visit_claims": """
        SELECT v.visit_id, v.patient_id, p.provider_id, p.provider_name, p.specialty,
               v.region_id, r.region_name, r.state, r.timezone, r.network_tier,
               v.visit_date, v.visit_type, c.claim_id, c.payer_name, c.claim_status,
               c.paid_amount, c.billed_amount, c.discount_amount, c.claim_date
        FROM {bronze_insurance_claims} c
        LEFT JOIN {bronze_patient_visits} v ON c.visit_id = v.visit_id
        LEFT JOIN {bronze_providers} p ON v.provider_id = p.provider_id
        LEFT JOIN {bronze_region_lookup} r ON v.region_id = r.region_id""",
}
