SELECT losing.sub_category, earning.discount_band AS last_profitable_discount,
       losing.discount_band AS first_lossmaking_discount, earning.margin_pct AS margin_at_last_profitable_pct,
       losing.margin_pct AS margin_at_first_lossmaking_pct, losing.lines AS lines_in_lossmaking_band
FROM discount_band_grid AS losing
JOIN discount_band_grid AS earning
  ON losing.sub_category IS NOT DISTINCT FROM earning.sub_category AND earning.discount_band < losing.discount_band
QUALIFY earning.discount_band = max(earning.discount_band) OVER (PARTITION BY losing.sub_category, losing.discount_band)
    AND losing.margin_pct < 0 AND earning.margin_pct >= 0
