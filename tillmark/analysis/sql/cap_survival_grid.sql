SELECT cap, (step * 0.05)::DECIMAL(4, 2) AS survival_rate, upper_bound_gain AS gain_if_all_survive,
       -lower_bound_gain AS profit_at_stake,
       (gain_if_all_survive * survival_rate)::DOUBLE - (profit_at_stake * (1 - survival_rate)) AS net_profit_change,
       100 * net_profit_change / nullif(actual_profit_2021, 0) AS pct_of_2021_profit,
       100 * profit_at_stake / nullif(gain_if_all_survive + profit_at_stake, 0) AS breakeven_survival_rate_pct
FROM (SELECT *, unnest(range(21)) AS step FROM last_year_under_caps)
