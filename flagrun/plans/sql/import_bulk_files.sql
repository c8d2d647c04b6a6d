WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at DESC) AS nth FROM games
)
SELECT g.match_id, g.map_id, g.time_limit, g.group_id, g.duration_s, g.red_name, g.blue_name,
       coalesce(a.map_name, 'Unknown Map') AS map_name, len(a.tiles) AS grid_rows,
       g.time_limit = 8 AND (g.group_id IS NULL OR g.group_id = '') AND coalesce(len(a.tiles) >= 1, false) AS eligible
FROM latest g LEFT JOIN arenas a USING (map_id) WHERE g.nth = 1
