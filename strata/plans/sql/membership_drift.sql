, side_a AS (SELECT DISTINCT category, entity FROM t_category_members WHERE entity IS NOT NULL),
side_b AS (
    SELECT DISTINCT json_extract_string(c, '$.category.name') AS category, name AS entity
    FROM (SELECT name, unnest(json_extract(body, '$.categories[*]')) AS c FROM landed WHERE feed = 'entity')
    WHERE json_extract_string(c, '$.category.name') IS NOT NULL AND name IS NOT NULL
)
SELECT category, entity, 'category_only' AS side FROM (SELECT * FROM side_a EXCEPT SELECT * FROM side_b)
UNION ALL
SELECT category, entity, 'entity_only' AS side FROM (SELECT * FROM side_b EXCEPT SELECT * FROM side_a)
