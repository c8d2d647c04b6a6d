SELECT DISTINCT player FROM roster WHERE player IS NOT NULL
