SELECT category, CAST(era_id AS BIGINT) AS era_id, CAST(count(*) AS BIGINT) AS entries
FROM entries WHERE era_id IS NOT NULL AND entity IS NOT NULL
GROUP BY category, era_id
