-- helper view: per map and player key over valid matches with a map
SELECT match_map AS map_name, player_key, arg_min(player, (match_id, run_id, player)) AS player,
       count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       sum(round_even(minutes * 10, 0)) / 10 AS minutes, sum(captures) AS captures,
       count(*) FILTER (WHERE won) / count(*) AS win_pct
FROM player_outcomes_v WHERE match_map IS NOT NULL GROUP BY ALL
