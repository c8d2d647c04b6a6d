SELECT match_id, player, count(*) AS good_handoffs
FROM credits_v WHERE counter = 'good_handoffs' AND player IS NOT NULL
GROUP BY match_id, player
