WITH roster AS (SELECT *, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM providers),
clean AS (
    SELECT * FROM roster
    WHERE provider_id IN (SELECT provider_id FROM roster WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) = 1)
),
ch AS (
    SELECT DISTINCT * FROM roster_changes
    WHERE updated_at IS NOT NULL AND provider_id IN (SELECT provider_id FROM clean)
),
day_rows AS (
    SELECT provider_id, CAST(updated_at AS DATE) AS d, max(updated_at) AS day_ts,
           arg_max(specialty, {'u': updated_at, 's': change_seq}) FILTER (WHERE specialty IS NOT NULL) AS day_specialty,
           arg_max(region_id, {'u': updated_at, 's': change_seq}) FILTER (WHERE region_id IS NOT NULL) AS day_region_id,
           arg_max(active_flag, {'u': updated_at, 's': change_seq}) FILTER (WHERE active_flag IS NOT NULL) AS day_active_flag
    FROM ch GROUP BY provider_id, CAST(updated_at AS DATE)
),
carried AS (
    SELECT provider_id, d, day_ts,
           last_value(day_specialty IGNORE NULLS) OVER w AS cur_specialty,
           last_value(day_region_id IGNORE NULLS) OVER w AS cur_region_id,
           last_value(day_active_flag IGNORE NULLS) OVER w AS cur_active_flag
    FROM day_rows
    WINDOW w AS (PARTITION BY provider_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
versions AS (
    SELECT b.provider_id, b.provider_name, coalesce(c.cur_specialty, b.specialty) AS specialty, b.npi_number,
           coalesce(c.cur_region_id, b.region_id) AS region_id, b.hire_date,
           coalesce(c.cur_active_flag, b.active_flag) AS active_flag, c.day_ts AS updated_at
    FROM carried c JOIN clean b ON c.provider_id = b.provider_id
    WHERE b.updated_at IS NOT NULL AND c.day_ts > b.updated_at
),
first_open AS (SELECT provider_id, min(updated_at) AS closed_at FROM versions GROUP BY provider_id),
history AS (
    SELECT b.provider_id, b.provider_name, b.specialty, b.npi_number, b.region_id, b.hire_date, b.active_flag, b.updated_at,
           md5(b.provider_id || '|' || coalesce(CAST(b.updated_at AS VARCHAR), '')) AS dbt_scd_id,
           b.updated_at AS dbt_updated_at, b.updated_at AS dbt_valid_from, f.closed_at AS dbt_valid_to
    FROM clean b LEFT JOIN first_open f ON b.provider_id = f.provider_id
    UNION ALL
    SELECT provider_id, provider_name, specialty, npi_number, region_id, hire_date, active_flag, updated_at,
           md5(provider_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')),
           updated_at, updated_at, lead(updated_at) OVER (PARTITION BY provider_id ORDER BY updated_at)
    FROM versions
)
, cv AS (
    SELECT c.visit_id, v.provider_id, v.visit_date, c.billed_amount, c.paid_amount
    FROM insurance_claims c LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
),
tagged AS (
    SELECT cv.*, (
        SELECT h.region_id FROM history h
        WHERE h.provider_id = cv.provider_id AND h.dbt_valid_from IS NOT NULL
          AND h.dbt_valid_from <= CAST(CAST(cv.visit_date AS DATE) AS TIMESTAMP)
          AND (h.dbt_valid_to IS NULL OR CAST(CAST(cv.visit_date AS DATE) AS TIMESTAMP) < h.dbt_valid_to)
    ) AS region_id
    FROM cv
)
SELECT region_id, count(*) AS claim_count, count(DISTINCT visit_id) AS visit_count,
       CAST(sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_billed,
       CAST(sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_paid
FROM tagged GROUP BY region_id
