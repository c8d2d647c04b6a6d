SELECT g.match_id, g.map_id,
       CASE WHEN a.map_id IS NULL THEN NULL ELSE coalesce(a.map_name, 'Unknown Map') END AS map_name,
       g.duration_s, g.first_landed_at, g.landings,
       date_diff('second', g.started_at, g.first_landed_at) AS delay_s
FROM latest_games g LEFT JOIN arenas a ON a.map_id = g.map_id
