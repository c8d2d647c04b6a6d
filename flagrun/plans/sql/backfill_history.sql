SELECT s.match_id, s.slot, s.player, s.team, s.minutes, s.cd, s.captures, s.grabs, s.hold, s.drops, s.pops,
       s.returns, s.tags, s.prevent, s.pups, s.block, s.button, s.support, s.pups_available, s.hold_against,
       s.ndpops, s.nrtags, s.kf, s.long_holds, s.flaccids, s.handoffs, s.good_handoffs,
       s.captures_off_handoffs, s.quick_returns, s.key_returns, s.returns_in_base,
       coalesce(m.map_name, 'Unknown Map') AS map_name
FROM match_stats_v s JOIN eligible_matches m USING (match_id)
WHERE s.match_id NOT IN (SELECT match_id FROM history_rows WHERE match_id IS NOT NULL)
