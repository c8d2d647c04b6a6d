SELECT n.match_id, n.map_id, n.duration_s
FROM latest_games n
WHERE n.match_id BETWEEN (SELECT max(next_match_id) FROM fetch_cursor)
                     AND (SELECT max(latest_match_id) FROM latest_index_v)
  AND n.match_id IN (SELECT match_id FROM eligible_matches)
  AND n.match_id NOT IN (SELECT match_id FROM history_rows WHERE match_id IS NOT NULL)
