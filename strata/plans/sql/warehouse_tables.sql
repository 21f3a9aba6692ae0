-- Landed documents and the twelve warehouse tables, written for DuckDB over the raw fetch tables.
-- A query file continues this WITH clause: with a leading comma for more CTEs, or a SELECT.
WITH raw_fetches AS (
    SELECT 'entity' AS feed, fetch_id, url, fetched_at, body FROM entity_docs
    UNION ALL SELECT 'category', fetch_id, url, fetched_at, body FROM category_docs
    UNION ALL SELECT 'skill', fetch_id, url, fetched_at, body FROM skill_docs
    UNION ALL SELECT 'family', fetch_id, url, fetched_at, body FROM family_docs
    UNION ALL SELECT 'era', fetch_id, url, fetched_at, body FROM era_docs
),
fetches AS (
    SELECT DISTINCT ON (fetch_id) * FROM raw_fetches ORDER BY fetch_id
),
checked AS (
    SELECT *,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'unparseable'
            WHEN json_type(body) <> 'OBJECT' THEN 'unparseable'
            WHEN NOT (json_exists(body, '$.id') AND json_exists(body, '$.name') AND CASE feed
                    WHEN 'entity' THEN json_exists(body, '$.stats') AND json_exists(body, '$.past_categories')
                                       AND json_exists(body, '$.categories')
                    WHEN 'category' THEN json_exists(body, '$.members')
                    WHEN 'skill' THEN json_exists(body, '$.learned_by')
                    WHEN 'family' THEN json_exists(body, '$.varieties')
                    ELSE json_exists(body, '$.families') AND json_exists(body, '$.categories') END)
                THEN 'missing_key'
            WHEN json_type(body, '$.id') = 'NULL' OR json_type(body, '$.name') = 'NULL'
                 OR (feed = 'entity' AND json_type(body, '$.past_categories') = 'NULL')
                THEN 'null_value'
        END AS reason
    FROM fetches
),
valid AS (
    SELECT feed, fetch_id, url, fetched_at, body,
           CAST(json_extract(body, '$.id') AS BIGINT) AS doc_id,
           COALESCE(CAST(json_extract(body, '$.page') AS BIGINT), 0) AS page,
           json_extract_string(body, '$.name') AS name
    FROM checked
    WHERE reason IS NULL
),
landed AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY feed, doc_id, page ORDER BY fetch_id) = 1
),
ent AS (
    SELECT name, body, CAST(json_array_length(body, '$.past_categories') AS BIGINT) AS n
    FROM landed WHERE feed = 'entity'
),
ent_original AS (
    SELECT name,
           CASE WHEN n > 0 THEN json_extract(body, '$.past_categories[0].categories')
                ELSE json_extract(body, '$.categories') END AS cats
    FROM ent
),
ent_steps AS (
    SELECT name, body, n, unnest(range(n)) AS i FROM ent
),
ent_history AS (
    SELECT name,
           json_extract_string(body, '$.past_categories[' || i || '].era.name') AS era_name,
           CASE WHEN i + 1 < n THEN json_extract(body, '$.past_categories[' || (i + 1) || '].categories')
                ELSE json_extract(body, '$.categories') END AS cats
    FROM ent_steps
),
t_categories AS (SELECT doc_id AS id, name FROM landed WHERE feed = 'category' AND page = 0),
t_skills AS (SELECT doc_id AS id, name FROM landed WHERE feed = 'skill' AND page = 0),
t_entities AS (SELECT doc_id AS id, name FROM landed WHERE feed = 'entity'),
t_eras AS (SELECT doc_id AS id, name FROM landed WHERE feed = 'era' AND page = 0),
t_category_members AS (
    SELECT name AS category, json_extract_string(e, '$.entity.name') AS entity
    FROM (SELECT name, unnest(json_extract(body, '$.members[*]')) AS e FROM landed WHERE feed = 'category')
),
t_skill_members AS (
    SELECT name AS skill, json_extract_string(e, '$.name') AS entity
    FROM (SELECT name, unnest(json_extract(body, '$.learned_by[*]')) AS e FROM landed WHERE feed = 'skill')
),
t_entity_stats AS (
    SELECT name AS entity, json_extract_string(e, '$.stat.name') AS stat,
           CAST(json_extract(e, '$.base_value') AS BIGINT) AS value
    FROM (SELECT name, unnest(json_extract(body, '$.stats[*]')) AS e FROM landed WHERE feed = 'entity')
),
t_family_members AS (
    SELECT name AS family, json_extract_string(e, '$.entity.name') AS entity
    FROM (SELECT name, unnest(json_extract(body, '$.varieties[*]')) AS e FROM landed WHERE feed = 'family')
),
t_era_families AS (
    SELECT doc_id AS era_id, json_extract_string(e, '$.name') AS family
    FROM (SELECT doc_id, unnest(json_extract(body, '$.families[*]')) AS e FROM landed WHERE feed = 'era')
),
t_era_categories AS (
    SELECT doc_id AS era_id, json_extract_string(e, '$.name') AS category
    FROM (SELECT doc_id, unnest(json_extract(body, '$.categories[*]')) AS e FROM landed WHERE feed = 'era')
),
t_initial_categories AS (
    SELECT name AS entity, json_extract_string(e, '$.category.name') AS category
    FROM (SELECT name, unnest(json_extract(cats, '$[*]')) AS e FROM ent_original)
),
t_category_history AS (
    SELECT name AS entity, era_name, json_extract_string(e, '$.category.name') AS category
    FROM (SELECT name, era_name, unnest(json_extract(cats, '$[*]')) AS e FROM ent_history)
),
debut AS (
    SELECT fm.entity, max(greatest(ef.era_id, ec.era_id)) AS debut_era
    FROM t_family_members fm
    JOIN t_era_families ef ON fm.family = ef.family
    JOIN t_initial_categories ic ON ic.entity = fm.entity
    JOIN t_era_categories ec ON ec.category = ic.category
    GROUP BY fm.entity
),
successors AS (
    SELECT id AS era_id, lead(id) OVER (ORDER BY id) AS next_era_id FROM (SELECT DISTINCT id FROM t_eras)
),
entries AS (
    SELECT c.name AS category, d.debut_era AS era_id, d.entity
    FROM (SELECT DISTINCT name FROM t_categories) c
    LEFT JOIN (SELECT ic.category, db.debut_era, ic.entity
               FROM t_initial_categories ic JOIN debut db ON db.entity = ic.entity) d
      ON d.category = c.name
    UNION
    SELECT h.category, s.next_era_id, h.entity
    FROM t_category_history h
    JOIN t_eras e ON e.name = h.era_name
    LEFT JOIN successors s ON s.era_id = e.id
),
contents AS (
    SELECT feed, doc_id, page, fetch_id,
           CASE feed
               WHEN 'entity' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'stats', body->'$.stats',
                                              'past_categories', body->'$.past_categories', 'categories', body->'$.categories',
                                              'page', body->'$.page')
               WHEN 'category' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'members', body->'$.members', 'page', body->'$.page')
               WHEN 'skill' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'learned_by', body->'$.learned_by', 'page', body->'$.page')
               WHEN 'family' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'varieties', body->'$.varieties', 'page', body->'$.page')
               ELSE json_object('id', body->'$.id', 'name', body->'$.name', 'families', body->'$.families',
                                'categories', body->'$.categories', 'page', body->'$.page')
           END AS content
    FROM valid
)
