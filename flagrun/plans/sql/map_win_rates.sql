SELECT map_name, count(*) AS games, count(*) FILTER (WHERE winner = 'red') AS red_wins,
       count(*) FILTER (WHERE winner = 'blue') AS blue_wins,
       count(*) FILTER (WHERE winner = 'red') / count(*) AS red_win_pct,
       count(*) FILTER (WHERE winner = 'blue') / count(*) AS blue_win_pct
FROM match_results_v WHERE map_name IS NOT NULL GROUP BY map_name
