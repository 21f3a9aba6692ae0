SELECT fetch_id, feed, url, reason FROM checked WHERE reason IS NOT NULL
