, holding AS (
    SELECT * FROM checked WHERE reason IS NULL OR reason = 'null_value'
)
SELECT fetch_id, feed,
       CASE feed
           WHEN 'entity' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'stats', body->'$.stats',
                                          'past_categories', body->'$.past_categories', 'categories', body->'$.categories')
           WHEN 'category' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'members', body->'$.members')
           WHEN 'skill' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'learned_by', body->'$.learned_by')
           WHEN 'family' THEN json_object('id', body->'$.id', 'name', body->'$.name', 'varieties', body->'$.varieties')
           ELSE json_object('id', body->'$.id', 'name', body->'$.name', 'families', body->'$.families',
                            'categories', body->'$.categories')
       END AS kept,
       json_exists(body, '$.page') AS has_page,
       body->'$.page' AS page_value
FROM holding
