, family_names AS (SELECT name FROM landed WHERE feed = 'family'),
refs AS (
    SELECT 'category_members.entity' AS source, entity AS name FROM t_category_members
        WHERE entity NOT IN (SELECT name FROM t_entities WHERE name IS NOT NULL)
    UNION ALL SELECT 'skill_members.entity', entity FROM t_skill_members
        WHERE entity NOT IN (SELECT name FROM t_entities WHERE name IS NOT NULL)
    UNION ALL SELECT 'family_members.entity', entity FROM t_family_members
        WHERE entity NOT IN (SELECT name FROM t_entities WHERE name IS NOT NULL)
    UNION ALL SELECT 'era_families.family', family FROM t_era_families
        WHERE family NOT IN (SELECT name FROM family_names WHERE name IS NOT NULL)
    UNION ALL SELECT 'initial_categories.category', category FROM t_initial_categories
        WHERE category NOT IN (SELECT name FROM t_categories WHERE name IS NOT NULL)
    UNION ALL SELECT 'category_history.category', category FROM t_category_history
        WHERE category NOT IN (SELECT name FROM t_categories WHERE name IS NOT NULL)
    UNION ALL SELECT 'category_history.era_name', era_name FROM t_category_history
        WHERE era_name NOT IN (SELECT name FROM t_eras WHERE name IS NOT NULL)
)
SELECT source, name, CAST(count(*) AS BIGINT) AS refs FROM refs WHERE name IS NOT NULL GROUP BY source, name
