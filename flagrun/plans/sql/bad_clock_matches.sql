WITH bad AS (
  SELECT match_id, seq, true AS is_flag FROM flag_events_v WHERE t_cs IS NULL
  UNION ALL
  SELECT match_id, seq, false FROM splat_points_v WHERE t_cs IS NULL
)
SELECT match_id, count(*) AS bad_rows, min(seq) FILTER (WHERE is_flag) AS first_bad_seq
FROM bad GROUP BY match_id
