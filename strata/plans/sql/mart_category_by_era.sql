SELECT category,
       CAST(count(entity) FILTER (WHERE era_id = 1) AS BIGINT) AS era_1,
       CAST(count(entity) FILTER (WHERE era_id = 2) AS BIGINT) AS era_2,
       CAST(count(entity) FILTER (WHERE era_id = 3) AS BIGINT) AS era_3,
       CAST(count(entity) FILTER (WHERE era_id = 4) AS BIGINT) AS era_4,
       CAST(count(entity) FILTER (WHERE era_id = 5) AS BIGINT) AS era_5,
       CAST(count(entity) FILTER (WHERE era_id = 6) AS BIGINT) AS era_6,
       CAST(count(entity) FILTER (WHERE era_id = 7) AS BIGINT) AS era_7,
       CAST(count(entity) FILTER (WHERE era_id = 8) AS BIGINT) AS era_8
FROM entries GROUP BY category ORDER BY category
