SELECT * FROM box_score_v
