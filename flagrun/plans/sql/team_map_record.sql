SELECT match_map AS map_name, upper(colour[1]) || lower(colour[2:]) AS team, count(*) AS games,
       count(*) FILTER (WHERE won) AS wins, sum(round_even(minutes * 10, 0)) / 10 AS minutes,
       sum(captures) AS captures, sum(grabs) AS grabs, sum(returns) AS returns
FROM player_outcomes_v WHERE match_map IS NOT NULL GROUP BY match_map, colour
