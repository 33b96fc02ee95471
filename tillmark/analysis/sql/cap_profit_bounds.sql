SELECT *, 100 * upper_bound_gain / nullif(actual_profit_2021, 0) AS upper_bound_gain_pct,
       100 * lower_bound_gain / nullif(actual_profit_2021, 0) AS lower_bound_gain_pct
FROM last_year_under_caps
WHERE cap IN (0.15, 0.20, 0.25, 0.30, 0.40, 0.50) AND orders_lost > 0
