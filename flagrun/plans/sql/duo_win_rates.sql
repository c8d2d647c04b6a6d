WITH member AS (SELECT DISTINCT match_id, colour, player_key, won FROM player_outcomes_v)
SELECT a.player_key AS player_a, b.player_key AS player_b, count(*) AS games,
       count(*) FILTER (WHERE a.won) AS wins, count(*) FILTER (WHERE a.won) / count(*) AS win_pct
FROM member a JOIN member b ON a.match_id = b.match_id AND a.colour = b.colour AND a.player_key < b.player_key
GROUP BY ALL
