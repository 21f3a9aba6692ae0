, steps AS (
    SELECT name, json_extract_string(body, '$.past_categories[' || i || '].era.name') AS era_name,
           json_extract(body, '$.past_categories[' || i || '].categories') AS held,
           CASE WHEN i + 1 < n THEN json_extract(body, '$.past_categories[' || (i + 1) || '].categories')
                ELSE json_extract(body, '$.categories') END AS cats
    FROM ent_steps
),
lists AS (
    SELECT name, era_name, coalesce(json_extract_string(held, '$[*].category.name'), []) AS earlier,
           coalesce(json_extract_string(cats, '$[*].category.name'), []) AS later
    FROM steps
),
moves AS (
    SELECT name, era_name, category, true AS joins FROM (SELECT *, unnest(later) AS category FROM lists)
    WHERE category IS NOT NULL AND NOT coalesce(list_contains(earlier, category), false)
    UNION
    SELECT name, era_name, category, false FROM (SELECT *, unnest(earlier) AS category FROM lists)
    WHERE category IS NOT NULL AND NOT coalesce(list_contains(later, category), false)
)
SELECT s.next_era_id AS era_id, m.category, count(DISTINCT m.name) FILTER (m.joins) AS joined,
       count(DISTINCT m.name) FILTER (NOT m.joins) AS departed
FROM moves m JOIN t_eras e ON e.name = m.era_name JOIN successors s ON s.era_id = e.id
WHERE s.next_era_id IS NOT NULL
GROUP BY s.next_era_id, m.category
