SELECT CASE WHEN h.hi IS NOT NULL AND h.hi >= c.next_match_id THEN h.hi + 1 ELSE c.next_match_id END AS next_match_id
FROM fetch_cursor c, (SELECT max(latest_match_id) AS hi FROM latest_index_v) h
