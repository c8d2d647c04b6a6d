SELECT player_key,
  coalesce(captures / nullif(minutes / 8, 0), 0) AS captures_per_8,
  coalesce(grabs / nullif(minutes / 8, 0), 0) AS grabs_per_8,
  coalesce(hold / nullif(minutes / 8, 0), 0) AS hold_per_8,
  coalesce(returns / nullif(minutes / 8, 0), 0) AS returns_per_8,
  coalesce(tags / nullif(minutes / 8, 0), 0) AS tags_per_8,
  coalesce(prevent / nullif(minutes / 8, 0), 0) AS prevent_per_8,
  coalesce(pops / nullif(minutes / 8, 0), 0) AS pops_per_8,
  coalesce(key_returns / nullif(minutes / 8, 0), 0) AS key_returns_per_8
FROM career_v
