SELECT match_id, slot,
       sum(pups) OVER (PARTITION BY match_id) AS pups_available,
       sum(hold) OVER (PARTITION BY match_id) - sum(hold) OVER (PARTITION BY match_id, team) AS hold_against
FROM box_score_v
