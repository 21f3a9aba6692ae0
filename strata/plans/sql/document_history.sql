, steps AS (
    SELECT feed, doc_id, page, fetched_at, fetch_id,
           CASE WHEN content = lag(content) OVER one THEN 0 ELSE 1 END AS begins
    FROM contents JOIN (SELECT fetch_id, fetched_at FROM valid) USING (fetch_id)
    WINDOW one AS (PARTITION BY feed, doc_id, page ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY feed, doc_id, page ORDER BY fetched_at, fetch_id) AS version FROM steps
)
SELECT feed, doc_id, page, CAST(version AS BIGINT) AS version, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY feed, doc_id, page ORDER BY version) AS valid_to,
       arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id, count(*) AS fetches
FROM numbered GROUP BY feed, doc_id, page, version
