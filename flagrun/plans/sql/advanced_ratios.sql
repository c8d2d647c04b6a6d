SELECT match_id, slot, player, flaccid_pct, chain_pct, qr_pct, rib_pct FROM match_stats_v
