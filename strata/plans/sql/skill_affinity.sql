, known AS (SELECT DISTINCT name FROM t_entities WHERE name IS NOT NULL),
holds AS (
    SELECT DISTINCT name, json_extract_string(c, '$.category.name') AS category
    FROM (SELECT name, unnest(json_extract(body, '$.categories[*]')) AS c FROM landed WHERE feed = 'entity')
    WHERE name IS NOT NULL AND json_extract_string(c, '$.category.name') IS NOT NULL
),
learns AS (
    SELECT DISTINCT skill, entity AS name FROM t_skill_members
    WHERE skill IS NOT NULL AND entity IN (SELECT name FROM known)
),
holders AS (SELECT category, count(*) AS holders FROM holds GROUP BY category),
learners AS (SELECT skill, count(*) AS learners FROM learns GROUP BY skill),
both_of AS (SELECT category, skill, count(*) AS shared FROM holds JOIN learns USING (name) GROUP BY category, skill)
SELECT category, skill, shared, holders, learners,
       (shared / holders) / (learners / (SELECT count(*) FROM known)) AS lift
FROM both_of JOIN holders USING (category) JOIN learners USING (skill)
