, docs AS (
    SELECT fetch_id, name, body, CAST(coalesce(json_array_length(body, '$.past_categories'), 0) AS BIGINT) AS n
    FROM landed WHERE feed = 'entity'
),
steps AS (SELECT *, unnest(range(n)) AS i FROM docs),
held AS (
    SELECT s.fetch_id, s.i, e.id AS until, json_extract(s.body, '$.past_categories[' || s.i || '].categories') AS cats
    FROM steps s
    JOIN (SELECT name, min(id) AS id FROM t_eras GROUP BY name) e
      ON e.name = json_extract_string(s.body, '$.past_categories[' || s.i || '].era.name')
),
lived AS (
    SELECT DISTINCT ON (d.fetch_id, k.id) k.id AS era_id, d.name,
           CASE WHEN h.fetch_id IS NULL THEN json_extract(d.body, '$.categories') ELSE h.cats END AS cats
    FROM docs d
    JOIN debut b ON b.entity = d.name
    JOIN (SELECT DISTINCT id FROM t_eras) k ON k.id >= b.debut_era
    LEFT JOIN held h ON h.fetch_id = d.fetch_id AND h.until >= k.id
    ORDER BY d.fetch_id, k.id, h.until, h.i
)
SELECT era_id, category, count(DISTINCT name) AS entities
FROM (SELECT era_id, name, unnest(json_extract_string(cats, '$[*].category.name')) AS category FROM lived)
WHERE category IS NOT NULL
GROUP BY era_id, category
