WITH c AS (SELECT DISTINCT * FROM roster_changes),
known AS (SELECT DISTINCT provider_id FROM providers WHERE provider_id IS NOT NULL),
r AS (
    SELECT c.*,
           CASE WHEN c.provider_id NOT IN (SELECT provider_id FROM known) THEN 'unknown_provider'
                WHEN c.updated_at IS NULL THEN 'missing_updated_at'
                WHEN c.specialty IS NULL AND c.region_id IS NULL AND c.active_flag IS NULL THEN 'no_change'
           END AS reason
    FROM c
)
SELECT change_seq, provider_id, specialty, region_id, active_flag, updated_at, reason IS NULL AS accepted, reason
FROM r
