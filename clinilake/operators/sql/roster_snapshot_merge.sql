WITH roster AS (SELECT *, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM providers),
once AS (SELECT provider_id FROM roster WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) = 1),
clean AS (SELECT * FROM roster WHERE provider_id IN (SELECT provider_id FROM once)),
ch AS (SELECT DISTINCT * FROM roster_changes WHERE updated_at IS NOT NULL),
latest AS (
    SELECT provider_id,
           arg_max(specialty, {'u': updated_at, 's': change_seq}) FILTER (WHERE specialty IS NOT NULL) AS new_specialty,
           arg_max(region_id, {'u': updated_at, 's': change_seq}) FILTER (WHERE region_id IS NOT NULL) AS new_region_id,
           arg_max(active_flag, {'u': updated_at, 's': change_seq}) FILTER (WHERE active_flag IS NOT NULL) AS new_active_flag,
           max(updated_at) AS new_updated_at
    FROM ch GROUP BY provider_id
),
src AS (
    SELECT c.provider_id, c.provider_name, coalesce(l.new_specialty, c.specialty) AS specialty, c.npi_number,
           coalesce(l.new_region_id, c.region_id) AS region_id, c.hire_date,
           coalesce(l.new_active_flag, c.active_flag) AS active_flag,
           coalesce(l.new_updated_at, c.updated_at) AS updated_at
    FROM clean c LEFT JOIN latest l ON c.provider_id = l.provider_id
),
j AS (
    SELECT c.*, s.updated_at AS src_updated_at, coalesce(s.updated_at > c.updated_at, false) AS later
    FROM clean c JOIN src s ON c.provider_id = s.provider_id
)
SELECT provider_id, provider_name, specialty, npi_number, region_id, hire_date, active_flag, updated_at,
       md5(provider_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS dbt_scd_id,
       updated_at AS dbt_updated_at, updated_at AS dbt_valid_from,
       CASE WHEN later THEN src_updated_at END AS dbt_valid_to
FROM j
UNION ALL
SELECT s.provider_id, s.provider_name, s.specialty, s.npi_number, s.region_id, s.hire_date, s.active_flag, s.updated_at,
       md5(s.provider_id || '|' || coalesce(CAST(s.updated_at AS VARCHAR), '')),
       s.updated_at, s.updated_at, CAST(NULL AS TIMESTAMP)
FROM src s JOIN j ON s.provider_id = j.provider_id
WHERE j.later
