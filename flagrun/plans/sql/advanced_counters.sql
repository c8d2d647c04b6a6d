SELECT * FROM advanced_counters_v
