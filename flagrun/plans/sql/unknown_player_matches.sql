SELECT match_id, count(DISTINCT player) AS unknown_players, min(player) AS first_unknown
FROM flag_events_v WHERE team IS NULL GROUP BY match_id
