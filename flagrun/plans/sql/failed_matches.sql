SELECT match_id, reason FROM failures_v
