SELECT * FROM match_results_v
