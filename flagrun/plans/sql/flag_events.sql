SELECT match_id, seq, kind, t_cs, player, team FROM flag_events_v
