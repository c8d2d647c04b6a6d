SELECT match_id, team_key, sum(captures) AS captures FROM clean_history_v GROUP BY ALL
