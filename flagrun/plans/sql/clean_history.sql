SELECT match_id, run_id, player, team, team_key, captures, minutes FROM clean_history_v
