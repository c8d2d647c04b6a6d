SELECT g.match_id, g.map_id, a.map_name, g.duration_s, g.red_name, g.blue_name
FROM latest_games g JOIN arenas a ON a.map_id = g.map_id AND len(a.tiles) >= 1
WHERE g.time_limit = 8 AND (g.group_id IS NULL OR g.group_id = '')
