SELECT DISTINCT player FROM roster
WHERE player IS NOT NULL AND player NOT IN (SELECT player FROM profile_cache WHERE url <> '')
