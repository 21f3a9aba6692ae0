SELECT feed, doc_id, name, fetch_id, 'family_without_era' AS reason
FROM landed
WHERE feed = 'family' AND page = 0
  AND name NOT IN (SELECT family FROM t_era_families WHERE family IS NOT NULL)
UNION ALL
SELECT feed, doc_id, name, fetch_id, 'entity_without_family' AS reason
FROM landed
WHERE feed = 'entity'
  AND name NOT IN (SELECT entity FROM t_family_members WHERE entity IS NOT NULL)
