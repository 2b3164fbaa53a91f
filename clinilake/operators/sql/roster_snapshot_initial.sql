WITH roster AS (SELECT *, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM providers),
once AS (SELECT provider_id FROM roster WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) = 1)
SELECT provider_id, provider_name, specialty, npi_number, region_id, hire_date, active_flag, updated_at,
       md5(provider_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS dbt_scd_id,
       updated_at AS dbt_updated_at, updated_at AS dbt_valid_from, CAST(NULL AS TIMESTAMP) AS dbt_valid_to
FROM roster WHERE provider_id IN (SELECT provider_id FROM once)
