-- helper view: the eight counters of every joined name of each accepted match, zero when
-- not credited, with the first team the name joined
SELECT t.match_id, t.player, t.first_team AS team,
  count(c.counter) FILTER (WHERE c.counter = 'long_holds') AS long_holds,
  count(c.counter) FILTER (WHERE c.counter = 'flaccids') AS flaccids,
  count(c.counter) FILTER (WHERE c.counter = 'handoffs') AS handoffs,
  count(c.counter) FILTER (WHERE c.counter = 'good_handoffs') AS good_handoffs,
  count(c.counter) FILTER (WHERE c.counter = 'captures_off_handoffs') AS captures_off_handoffs,
  count(c.counter) FILTER (WHERE c.counter = 'quick_returns') AS quick_returns,
  count(c.counter) FILTER (WHERE c.counter = 'key_returns') AS key_returns,
  count(c.counter) FILTER (WHERE c.counter = 'returns_in_base') AS returns_in_base
FROM player_teams_v t
  JOIN eligible_matches USING (match_id)
  LEFT JOIN credits_v c ON c.match_id = t.match_id AND c.player = t.player
WHERE t.match_id NOT IN (SELECT match_id FROM failures_v)
GROUP BY t.match_id, t.player, t.first_team
