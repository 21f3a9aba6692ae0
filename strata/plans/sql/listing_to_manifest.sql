, listing_rows AS (
    SELECT DISTINCT ON (fetch_id) * FROM listings ORDER BY fetch_id
),
parsed_listings AS (
    SELECT feed, fetch_id, fetched_at, TRY_CAST(json_extract(body, '$.count') AS BIGINT) AS cnt, body
    FROM listing_rows
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
listed AS (
    SELECT feed, fetch_id, fetched_at, cnt,
           json_extract_string(r, '$.url') AS url, json_extract_string(r, '$.name') AS name
    FROM (SELECT *, unnest(json_extract(body, '$.results[*]')) AS r FROM parsed_listings)
)
SELECT feed, url, min(name) AS name, arg_max(cnt, (fetched_at, fetch_id)) AS advertised
FROM listed GROUP BY feed, url
