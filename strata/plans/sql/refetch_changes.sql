SELECT feed, doc_id, page, CAST(count(DISTINCT content) AS BIGINT) AS versions,
       min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM contents GROUP BY feed, doc_id, page HAVING count(DISTINCT content) >= 2
