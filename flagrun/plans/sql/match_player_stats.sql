SELECT * FROM match_stats_v
