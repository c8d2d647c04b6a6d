SELECT match_id,
       CASE WHEN team_keys <> 2 THEN 'team_count' ELSE 'incomplete' END AS reason, team_keys
FROM match_summary_v
WHERE team_keys <> 2 OR NOT (max_minutes >= 8 OR abs(red_captures - blue_captures) IN (0, 5))
