-- url_encode keeps only letters, digits and - _ . ~; the search address also keeps '/'
WITH missing AS (
  SELECT DISTINCT player FROM roster
  WHERE player IS NOT NULL AND player NOT IN (SELECT player FROM profile_cache WHERE url <> '')
)
SELECT player, 'https://stats.example.test/playersearch?q=' || replace(url_encode(player), '%2F', '/') AS url
FROM missing
