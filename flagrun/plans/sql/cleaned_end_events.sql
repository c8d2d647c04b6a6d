SELECT match_id, side, n, t_cs, kind, player, seq FROM side_ends_v
