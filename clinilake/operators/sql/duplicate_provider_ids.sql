WITH v AS (SELECT *, count(*) AS n FROM providers WHERE provider_id IS NOT NULL GROUP BY ALL)
SELECT provider_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY provider_id HAVING sum(n) >= 2
