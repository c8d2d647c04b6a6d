-- helper view: valid matches with their winner
SELECT match_id, red_captures, blue_captures, max_minutes,
       CASE WHEN red_captures > blue_captures THEN 'red' ELSE 'blue' END AS winner, map_name
FROM match_summary_v
WHERE team_keys = 2 AND (max_minutes >= 8 OR abs(red_captures - blue_captures) IN (0, 5))
