-- helper view: usable history rows with the stripped, lower-cased team key
SELECT *, lower(regexp_replace(team, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g')) AS team_key
FROM history_rows
WHERE match_id IS NOT NULL AND player IS NOT NULL AND team IS NOT NULL
