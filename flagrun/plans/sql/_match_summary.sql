-- helper view: per history match, team keys, captures by colour, longest minutes and map
SELECT match_id, count(DISTINCT team_key) AS team_keys,
       coalesce(sum(captures) FILTER (WHERE team_key = 'red'), 0) AS red_captures,
       coalesce(sum(captures) FILTER (WHERE team_key = 'blue'), 0) AS blue_captures,
       max(minutes) AS max_minutes,
       arg_min(map_name, (run_id, player, map_name)) FILTER (WHERE map_name IS NOT NULL) AS map_name
FROM clean_history_v GROUP BY match_id
