WITH roster AS (SELECT *, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM providers),
ch AS (SELECT DISTINCT * FROM roster_changes WHERE updated_at IS NOT NULL),
latest AS (
    SELECT provider_id,
           arg_max(specialty, {'u': updated_at, 's': change_seq}) FILTER (WHERE specialty IS NOT NULL) AS new_specialty,
           arg_max(region_id, {'u': updated_at, 's': change_seq}) FILTER (WHERE region_id IS NOT NULL) AS new_region_id,
           arg_max(active_flag, {'u': updated_at, 's': change_seq}) FILTER (WHERE active_flag IS NOT NULL) AS new_active_flag,
           max(updated_at) AS new_updated_at
    FROM ch GROUP BY provider_id
)
SELECT r.provider_id, r.provider_name, coalesce(l.new_specialty, r.specialty) AS specialty, r.npi_number,
       coalesce(l.new_region_id, r.region_id) AS region_id, r.hire_date,
       coalesce(l.new_active_flag, r.active_flag) AS active_flag,
       coalesce(l.new_updated_at, r.updated_at) AS updated_at
FROM roster r LEFT JOIN latest l ON r.provider_id = l.provider_id
