-- helper view: roster rows of eligible matches with last team, minutes and support
WITH r AS (SELECT DISTINCT * FROM roster SEMI JOIN eligible_matches USING (match_id))
SELECT r.match_id, r.slot, r.player, t.last_team AS team,
       round_even(r.time_s / 60.0 * 10, 0) / 10 AS minutes,
       r.cd, r.captures, r.grabs, r.hold, r.drops, r.pops, r.returns, r.tags, r.prevent, r.pups,
       r.block, r.button, (r.button // 5) + 2 * (r.block // 5) AS support
FROM r LEFT JOIN player_teams_v t USING (match_id, player)
