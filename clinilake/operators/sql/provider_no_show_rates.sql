WITH g AS (
    SELECT provider_id, count(*) AS visits, count(*) FILTER (WHERE visit_status = 'No-Show') AS no_shows
    FROM patient_visits GROUP BY provider_id
)
SELECT provider_id, visits, no_shows,
       CAST((2 * CAST(no_shows AS HUGEINT) * 10000 + visits) // (2 * visits) AS DOUBLE) / 10000 AS no_show_rate
FROM g
