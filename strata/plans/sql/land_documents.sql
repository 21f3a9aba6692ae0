SELECT feed, doc_id, page, name, fetch_id, fetched_at FROM landed
