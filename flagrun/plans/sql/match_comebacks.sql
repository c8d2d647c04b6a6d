WITH instants AS (
  SELECT p.match_id, p.end_cs, count(*) FILTER (WHERE p.side = m.blue_name) AS blue,
         count(*) FILTER (WHERE p.side <> m.blue_name) AS red
  FROM possessions_v p JOIN eligible_matches m USING (match_id)
  WHERE p.end_kind = 'capture' GROUP BY ALL
),
scores AS (
  SELECT a.match_id, a.end_cs, sum(b.blue) AS blue, sum(b.red) AS red
  FROM instants a JOIN instants b ON a.match_id = b.match_id AND b.end_cs <= a.end_cs GROUP BY ALL
),
leads AS (
  SELECT match_id, end_cs, blue > red AS blue_leads,
         lag(blue > red) OVER (PARTITION BY match_id ORDER BY end_cs) AS blue_led
  FROM scores WHERE blue <> red
),
final AS (SELECT match_id, max(blue) AS blue, max(red) AS red FROM scores GROUP BY match_id)
SELECT m.match_id, CAST(coalesce(f.red, 0) AS BIGINT) AS red_captures,
       CAST(coalesce(f.blue, 0) AS BIGINT) AS blue_captures,
       CAST(coalesce((SELECT max(greatest(red - blue, 0)) FROM scores s WHERE s.match_id = m.match_id), 0) AS BIGINT) AS red_max_lead,
       CAST(coalesce((SELECT max(greatest(blue - red, 0)) FROM scores s WHERE s.match_id = m.match_id), 0) AS BIGINT) AS blue_max_lead,
       (SELECT count(*) FROM leads l WHERE l.match_id = m.match_id AND blue_leads <> blue_led) AS lead_changes,
       (SELECT min(s.end_cs) FROM scores s WHERE s.match_id = m.match_id AND f.blue <> f.red
          AND NOT EXISTS (SELECT 1 FROM scores later WHERE later.match_id = s.match_id AND later.end_cs >= s.end_cs
                            AND sign(later.blue - later.red) <> sign(f.blue - f.red))) AS decided_cs
FROM (SELECT DISTINCT match_id FROM possessions_v) m LEFT JOIN final f USING (match_id)
