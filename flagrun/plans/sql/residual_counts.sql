SELECT match_id, slot, pops - drops AS ndpops, tags - returns AS nrtags, grabs - drops - captures AS kf
FROM box_score_v
