SELECT match_id, arg_min(map_id, landed_at) AS map_id, arg_min(time_limit, landed_at) AS time_limit,
       arg_min(group_id, landed_at) AS group_id, arg_min(duration_s, landed_at) AS duration_s,
       min(landed_at) AS first_landed_at
FROM games GROUP BY match_id
