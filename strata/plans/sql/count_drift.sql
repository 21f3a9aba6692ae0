, parsed_listings AS (
    SELECT feed, body FROM listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
listed AS (
    SELECT feed, count(DISTINCT id) AS listed FROM (
        SELECT feed, TRY_CAST(regexp_extract(regexp_replace(json_extract_string(r, '$.url'), '\?.*$', ''), '(\d+)\D*$', 1) AS BIGINT) AS id
        FROM (SELECT feed, unnest(json_extract(body, '$.results[*]')) AS r FROM parsed_listings))
    WHERE id IS NOT NULL GROUP BY feed
),
have AS (SELECT feed, count(DISTINCT doc_id) AS landed FROM landed GROUP BY feed),
feeds AS (
    SELECT feed FROM listings WHERE feed IS NOT NULL
    UNION SELECT 'entity' FROM entity_docs UNION SELECT 'category' FROM category_docs
    UNION SELECT 'skill' FROM skill_docs UNION SELECT 'family' FROM family_docs UNION SELECT 'era' FROM era_docs
)
SELECT f.feed, CAST(coalesce(listed, 0) AS BIGINT) AS listed, CAST(coalesce(landed, 0) AS BIGINT) AS landed,
       CAST(greatest(coalesce(listed, 0) - coalesce(landed, 0), 0) AS BIGINT) AS new_docs,
       coalesce(listed, 0) > coalesce(landed, 0) AS has_new
FROM feeds f LEFT JOIN listed l ON f.feed = l.feed LEFT JOIN have h ON f.feed = h.feed
