SELECT category, CAST(era_id AS BIGINT) AS era_id, entity FROM entries
