SELECT player_key,
  coalesce(pups / nullif(pups_available, 0), 0) AS pup_pct,
  coalesce(captures / nullif(grabs, 0), 0) AS score_pct,
  coalesce(flaccids / nullif(grabs, 0), 0) AS flaccid_pct,
  coalesce(good_handoffs / nullif(handoffs, 0), 0) AS chain_pct,
  coalesce(quick_returns / nullif(returns, 0), 0) AS qr_pct,
  coalesce(returns_in_base / nullif(returns, 0), 0) AS rib_pct,
  coalesce(tags / nullif(pops, 0), 0) AS kd,
  coalesce(hold / nullif(grabs, 0), 0) AS hold_per_grab,
  coalesce(prevent / nullif(returns, 0), 0) AS prevent_per_return,
  coalesce(prevent / nullif(hold_against, 0), 0) AS prevent_per_hold_against,
  coalesce(captures / nullif(minutes, 0), 0) AS caps_per_min,
  coalesce(grabs / nullif(minutes, 0), 0) AS grabs_per_min,
  coalesce(hold / nullif(minutes, 0), 0) AS hold_per_min,
  coalesce(tags / nullif(minutes, 0), 0) AS tags_per_min,
  coalesce(cd / nullif(minutes, 0), 0) AS cd_per_min
FROM career_v
