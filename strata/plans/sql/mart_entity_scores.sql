SELECT entity, CAST(sum(value) AS BIGINT) AS score
FROM t_entity_stats GROUP BY entity
ORDER BY score DESC NULLS LAST, entity
