-- helper view: one row per match id from its latest landing
SELECT match_id, arg_max(map_id, landed_at) AS map_id, arg_max(time_limit, landed_at) AS time_limit,
       arg_max(group_id, landed_at) AS group_id, arg_max(duration_s, landed_at) AS duration_s,
       arg_max(red_name, landed_at) AS red_name, arg_max(blue_name, landed_at) AS blue_name,
       arg_max(started_at, landed_at) AS started_at, max(landed_at) AS landed_at,
       min(landed_at) AS first_landed_at, count(*) AS landings
FROM games GROUP BY match_id
