SELECT match_id, map_id, time_limit, group_id, duration_s, red_name, blue_name, landed_at
FROM latest_games
WHERE match_id BETWEEN (SELECT max(next_match_id) FROM fetch_cursor)
                   AND (SELECT max(latest_match_id) FROM latest_index_v)
