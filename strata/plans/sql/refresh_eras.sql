, era_listings AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, body FROM listings WHERE feed = 'era' ORDER BY fetch_id
),
checks AS (
    SELECT fetch_id, fetched_at AS check_time, CAST(json_extract(body, '$.count') AS BIGINT) AS advertised
    FROM era_listings
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.count') IN ('UBIGINT', 'BIGINT') ELSE false END
),
counted AS (
    SELECT c.fetch_id, c.check_time, c.advertised,
           (SELECT CAST(count(DISTINCT v.doc_id) AS BIGINT) FROM valid v WHERE v.feed = 'era' AND v.fetched_at < c.check_time) AS landed
    FROM checks c
)
SELECT fetch_id, check_time, advertised, landed,
       CAST(greatest(advertised - landed, 0) AS BIGINT) AS new_eras,
       CASE WHEN greatest(advertised - landed, 0) = 0 THEN 'No new generations!'
            ELSE 'New generations available, ' || greatest(advertised - landed, 0) || ' will be downloaded' END AS message
FROM counted
