WITH pops AS (
  SELECT m.map_id, m.map_name, CAST(floor(s.y / 40) AS BIGINT) AS tile_row, CAST(floor(s.x / 40) AS BIGINT) AS tile_col,
         CASE s.team WHEN m.blue_name THEN 'blue' WHEN m.red_name THEN 'red' END AS colour
  FROM splat_points_v s JOIN eligible_matches m USING (match_id)
)
SELECT p.map_id, coalesce(p.map_name, 'Unknown Map') AS map_name, tile_row, tile_col,
       CASE WHEN tile_row >= 0 AND tile_col >= 0 THEN any_value(a.tiles)[tile_row + 1][tile_col + 1] END AS tile_code,
       count(*) AS pops, count(*) FILTER (WHERE colour = 'red') AS red_pops,
       count(*) FILTER (WHERE colour = 'blue') AS blue_pops
FROM pops p JOIN arenas a USING (map_id)
GROUP BY p.map_id, p.map_name, tile_row, tile_col
