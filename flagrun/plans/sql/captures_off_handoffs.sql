SELECT match_id, player, count(*) AS captures_off_handoffs
FROM credits_v WHERE counter = 'captures_off_handoffs' AND player IS NOT NULL
GROUP BY match_id, player
