-- helper view: end events of each side of matches with parseable clocks and joined actors,
-- after both clean-up passes, numbered n on their side; first_is_return marks a side whose
-- first end before any clean-up was a return
WITH ends AS (
  SELECT match_id, side, seq, kind, t_cs, player, kind_rank
  FROM routed_v
  WHERE side IS NOT NULL AND kind <> 'grab' AND NOT bad_clock AND NOT unknown_player
),
first_end AS (
  SELECT match_id, side, arg_min(kind, (t_cs, kind_rank, seq, player)) = 'return' AS first_is_return
  FROM ends GROUP BY match_id, side
),
pass1 AS (
  SELECT * FROM (
    SELECT *, lead(kind) OVER w AS next_kind, lead(t_cs) OVER w AS next_t
    FROM ends WINDOW w AS (PARTITION BY match_id, side ORDER BY t_cs, kind_rank, seq, player))
  WHERE NOT (kind = 'drop' AND coalesce(next_kind = 'return' AND next_t = t_cs, false))
),
pass2 AS (
  SELECT * FROM (
    SELECT match_id, side, seq, kind, t_cs, player, kind_rank,
           lead(t_cs) OVER w AS next_t, lag(t_cs) OVER w AS prev_t, lag(kind) OVER w AS prev_kind
    FROM pass1 WINDOW w AS (PARTITION BY match_id, side ORDER BY t_cs, kind_rank, seq, player))
  WHERE NOT (coalesce(kind = 'drop' AND next_t - t_cs < 25, false)
             OR coalesce(prev_kind <> 'drop' AND t_cs - prev_t < 25, false))
)
SELECT p.match_id, p.side,
       row_number() OVER (PARTITION BY p.match_id, p.side ORDER BY p.t_cs, p.kind_rank, p.seq, p.player) AS n,
       p.t_cs, p.kind, p.player, p.seq, f.first_is_return
FROM pass2 p JOIN first_end f USING (match_id, side)
