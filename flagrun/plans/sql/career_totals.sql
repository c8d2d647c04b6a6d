SELECT player_key, captures, grabs, hold, drops, pops, returns, tags, prevent, pups, pups_available,
       block, button, support, hold_against, long_holds, flaccids, handoffs, good_handoffs,
       captures_off_handoffs, quick_returns, key_returns, returns_in_base, ndpops, nrtags, kf, cd
FROM career_v
