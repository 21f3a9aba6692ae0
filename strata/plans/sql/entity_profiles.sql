, links AS (
    SELECT entity, 'family' AS kind, family AS linked FROM t_family_members
    UNION SELECT entity, 'skill', skill FROM t_skill_members
    UNION SELECT entity, 'original', category FROM t_initial_categories
    UNION SELECT name, 'current', unnest(json_extract_string(body, '$.categories[*].category.name')) FROM landed WHERE feed = 'entity'
),
lists AS (
    SELECT entity, list_sort(list(linked) FILTER (kind = 'family')) AS families,
           list_sort(list(linked) FILTER (kind = 'skill')) AS skills,
           list_sort(list(linked) FILTER (kind = 'original')) AS original_categories,
           list_sort(list(linked) FILTER (kind = 'current')) AS current_categories
    FROM links WHERE linked IS NOT NULL GROUP BY entity
),
scores AS (SELECT entity, CAST(sum(value) AS BIGINT) AS score FROM t_entity_stats GROUP BY entity)
SELECT e.name AS entity, coalesce(l.families, []) AS families, d.debut_era,
       coalesce(l.original_categories, []) AS original_categories,
       coalesce(l.current_categories, []) AS current_categories, coalesce(l.skills, []) AS skills, s.score
FROM (SELECT DISTINCT name FROM t_entities) e
LEFT JOIN lists l ON l.entity = e.name
LEFT JOIN debut d ON d.entity = e.name
LEFT JOIN scores s ON s.entity = e.name
