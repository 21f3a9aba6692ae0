, parsed_listings AS (
    SELECT feed, body FROM listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
listed AS (
    SELECT DISTINCT feed, json_extract_string(r, '$.url') AS url
    FROM (SELECT feed, unnest(json_extract(body, '$.results[*]')) AS r FROM parsed_listings)
),
fetched AS (SELECT DISTINCT feed, regexp_replace(url, '\?.*$', '') AS url FROM raw_fetches),
put AS (SELECT DISTINCT feed, regexp_replace(url, '\?.*$', '') AS url FROM landed),
everything AS (SELECT feed, url FROM listed UNION SELECT feed, url FROM fetched)
SELECT e.feed, e.url,
       EXISTS (SELECT 1 FROM listed x WHERE x.feed = e.feed AND x.url = e.url) AS listed,
       EXISTS (SELECT 1 FROM fetched x WHERE x.feed = e.feed AND x.url = e.url) AS fetched,
       EXISTS (SELECT 1 FROM put x WHERE x.feed = e.feed AND x.url = e.url) AS landed
FROM everything e
