WITH b AS (
  SELECT *, sum(pups) OVER (PARTITION BY match_id) AS pups_available,
         sum(hold) OVER (PARTITION BY match_id) - sum(hold) OVER (PARTITION BY match_id, team) AS hold_against
  FROM box_score_v
)
SELECT match_id, slot,
  coalesce(round_even(tags / nullif(pops, 0) * 100, 0) / 100, 0) + 0.0 AS kd,
  coalesce(round_even(pups / nullif(pups_available, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS pup_pct,
  coalesce(round_even(captures / nullif(grabs, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS score_pct,
  coalesce(round_even(hold / nullif(grabs, 0) * 100, 0) / 100, 0) + 0.0 AS hold_per_grab,
  coalesce(round_even(prevent / nullif(returns, 0) * 100, 0) / 100, 0) + 0.0 AS prevent_per_return,
  coalesce(round_even(prevent / nullif(hold_against, 0) * 100, 0) / 100, 0) + 0.0 AS prevent_per_hold_against
FROM b
