SELECT sub_category, max(discount_band) FILTER (margin_pct >= 0) AS highest_profitable_band,
       coalesce(highest_profitable_band, 0.85) AS breakeven_cap,
       min(discount_band) FILTER (margin_pct < 0) AS first_negative_band,
       count(*) FILTER (margin_pct < 0) AS negative_bands, count(*) AS bands_observed
FROM discount_band_grid
GROUP BY sub_category
