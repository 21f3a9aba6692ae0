, targets AS (
    SELECT feed, doc_id, name FROM landed WHERE name IS NOT NULL AND (page = 0 OR feed IN ('entity', 'family'))
),
linked AS (
    SELECT 'category_members.entity' AS source, 'entity' AS target, json_extract(e, '$.entity') AS ref
    FROM (SELECT unnest(json_extract(body, '$.members[*]')) AS e FROM landed WHERE feed = 'category')
    UNION ALL SELECT 'skill_members.entity', 'entity', e
    FROM (SELECT unnest(json_extract(body, '$.learned_by[*]')) AS e FROM landed WHERE feed = 'skill')
    UNION ALL SELECT 'family_members.entity', 'entity', json_extract(e, '$.entity')
    FROM (SELECT unnest(json_extract(body, '$.varieties[*]')) AS e FROM landed WHERE feed = 'family')
    UNION ALL SELECT 'era_families.family', 'family', e
    FROM (SELECT unnest(json_extract(body, '$.families[*]')) AS e FROM landed WHERE feed = 'era')
    UNION ALL SELECT 'initial_categories.category', 'category', json_extract(e, '$.category')
    FROM (SELECT unnest(json_extract(cats, '$[*]')) AS e FROM ent_original)
    UNION ALL SELECT 'category_history.category', 'category', json_extract(e, '$.category')
    FROM (SELECT unnest(json_extract(cats, '$[*]')) AS e FROM ent_history)
    UNION ALL SELECT 'category_history.era_name', 'era', era
    FROM (SELECT json_extract(body, '$.past_categories[' || i || '].era') AS era,
                 unnest(json_extract(CASE WHEN i + 1 < n THEN json_extract(body, '$.past_categories[' || (i + 1) || '].categories')
                                          ELSE json_extract(body, '$.categories') END, '$[*]')) AS e
          FROM ent_steps)
),
broken AS (
    SELECT source, target, name, url, count(*) AS refs,
           TRY_CAST(NULLIF(regexp_extract(split_part(split_part(url, '?', 1), '#', 1), '/([0-9]+)/?$', 1), '') AS BIGINT) AS id
    FROM (SELECT source, target, json_extract_string(ref, '$.name') AS name, json_extract_string(ref, '$.url') AS url FROM linked) r
    WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.feed = r.target AND t.name = r.name)
    GROUP BY source, target, name, url
)
SELECT source, b.name, url, min(t.name) AS repaired_name, refs
FROM broken b LEFT JOIN targets t ON t.feed = b.target AND t.doc_id = b.id
GROUP BY source, b.name, url, refs
