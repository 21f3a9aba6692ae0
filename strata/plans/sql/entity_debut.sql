SELECT entity, CAST(debut_era AS BIGINT) AS debut_era FROM debut
