SELECT v.fetch_id,
       [json_extract_string(c, '$.category.name') FOR c IN json_extract(
            CASE WHEN n > 0 THEN json_extract(body, '$.past_categories[0].categories')
                 ELSE json_extract(body, '$.categories') END, '$[*]')] AS original,
       [{'era': json_extract_string(json_extract(body, '$.past_categories'), '$[' || i || '].era.name'),
         'categories': [json_extract_string(c, '$.category.name') FOR c IN json_extract(
             CASE WHEN i + 1 < n THEN json_extract(json_extract(body, '$.past_categories'), '$[' || (i + 1) || '].categories')
                  ELSE json_extract(body, '$.categories') END, '$[*]')]}
        FOR i IN range(n)] AS history
FROM (SELECT fetch_id, body, CAST(json_array_length(body, '$.past_categories') AS BIGINT) AS n
      FROM valid WHERE feed = 'entity') v
