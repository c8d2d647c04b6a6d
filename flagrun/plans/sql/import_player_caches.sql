SELECT player, p.url, r.tier, r.skill, r.rank
FROM profile_cache p FULL JOIN rating_cache r USING (player)
