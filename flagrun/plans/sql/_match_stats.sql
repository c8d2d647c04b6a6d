-- helper view: per roster slot of accepted matches, the box score with match context,
-- residual counts and rounded ratios, inner-joined with the possession counters
WITH b AS (
  SELECT *, sum(pups) OVER (PARTITION BY match_id) AS pups_available,
         sum(hold) OVER (PARTITION BY match_id) - sum(hold) OVER (PARTITION BY match_id, team) AS hold_against
  FROM box_score_v
)
SELECT b.match_id, b.slot, b.player, b.team, b.minutes, b.cd, b.captures, b.grabs, b.hold,
  b.drops, b.pops, b.returns, b.tags, b.prevent, b.pups, b.pups_available, b.block, b.button,
  b.support, b.hold_against,
  coalesce(round_even(b.tags / nullif(b.pops, 0) * 100, 0) / 100, 0) + 0.0 AS kd,
  coalesce(round_even(b.pups / nullif(b.pups_available, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS pup_pct,
  coalesce(round_even(b.captures / nullif(b.grabs, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS score_pct,
  b.pops - b.drops AS ndpops, b.tags - b.returns AS nrtags, b.grabs - b.drops - b.captures AS kf,
  coalesce(round_even(b.hold / nullif(b.grabs, 0) * 100, 0) / 100, 0) + 0.0 AS hold_per_grab,
  coalesce(round_even(b.prevent / nullif(b.returns, 0) * 100, 0) / 100, 0) + 0.0 AS prevent_per_return,
  coalesce(round_even(b.prevent / nullif(b.hold_against, 0) * 100, 0) / 100, 0) + 0.0 AS prevent_per_hold_against,
  a.long_holds, a.flaccids, a.handoffs, a.good_handoffs, a.captures_off_handoffs,
  a.quick_returns, a.key_returns, a.returns_in_base,
  coalesce(round_even(a.flaccids / nullif(b.grabs, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS flaccid_pct,
  coalesce(round_even(a.good_handoffs / nullif(a.handoffs, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS chain_pct,
  coalesce(round_even(a.quick_returns / nullif(b.returns, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS qr_pct,
  coalesce(round_even(a.returns_in_base / nullif(b.returns, 0) * 100 * 100, 0) / 100, 0) + 0.0 AS rib_pct
FROM b JOIN advanced_counters_v a USING (match_id, player)
