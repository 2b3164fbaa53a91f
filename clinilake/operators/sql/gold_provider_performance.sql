WITH sp AS (
    SELECT p.provider_id, p.provider_name, p.specialty, p.region_id, r.region_name, r.network_tier
    FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
v AS (
    SELECT pv.visit_id, pv.provider_id, sp.provider_name, sp.specialty, sp.region_id,
           sp.region_name, sp.network_tier, pv.visit_status
    FROM patient_visits pv LEFT JOIN sp ON pv.provider_id = sp.provider_id
),
sc AS (
    SELECT v.provider_id, c.billed_amount, c.allowed_amount, c.paid_amount, c.discount_amount,
           c.claim_status = 'Denied' AS is_denied
    FROM insurance_claims c LEFT JOIN v ON c.visit_id = v.visit_id
),
va AS (
    SELECT provider_id, count(*) AS tv,
           count(*) FILTER (WHERE visit_status = 'Completed') AS cv,
           count(*) FILTER (WHERE visit_status = 'No-Show') AS nv,
           count(*) FILTER (WHERE visit_status = 'Cancelled') AS xv
    FROM v GROUP BY provider_id
),
ca AS (
    SELECT provider_id, count(*) AS tc,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b,
           sum(CAST(round(allowed_amount * 100) AS HUGEINT)) AS a,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p,
           sum(CAST(round(discount_amount * 100) AS HUGEINT)) AS d,
           count(*) FILTER (WHERE is_denied) AS dc
    FROM sc GROUP BY provider_id
)
SELECT v.provider_id, v.provider_name, v.specialty, v.region_id, v.region_name, v.network_tier,
       coalesce(va.tv, 0) AS total_visits,
       coalesce(va.cv, 0) AS completed_visits,
       coalesce(va.nv, 0) AS no_show_visits,
       coalesce(va.xv, 0) AS cancelled_visits,
       coalesce(ca.tc, 0) AS total_claims,
       CAST(coalesce(ca.b, 0) AS DOUBLE) / 100 AS total_billed,
       CAST(coalesce(ca.a, 0) AS DOUBLE) / 100 AS total_allowed,
       CAST(coalesce(ca.p, 0) AS DOUBLE) / 100 AS total_paid,
       CAST(coalesce(ca.d, 0) AS DOUBLE) / 100 AS total_discount,
       coalesce(ca.dc, 0) AS denied_claims,
       CASE WHEN coalesce(ca.tc, 0) = 0 THEN 0.0
            ELSE CAST((2 * CAST(ca.dc AS HUGEINT) * 10000 + ca.tc) // (2 * ca.tc) AS DOUBLE) / 10000 END
           AS denial_rate,
       CASE WHEN coalesce(va.cv, 0) = 0 THEN 0.0
            WHEN ca.p IS NULL THEN NULL
            ELSE CAST(sign(ca.p) * ((2 * abs(ca.p) + va.cv) // (2 * va.cv)) AS DOUBLE) / 100 END
           AS average_rev_per_visit
FROM v
LEFT JOIN va ON v.provider_id = va.provider_id
LEFT JOIN ca ON v.provider_id = ca.provider_id
