WITH line AS (
    SELECT *, max(discount) OVER (PARTITION BY order_id) AS deepest FROM fact_lines WHERE year = 2021
)
SELECT cap, sum(profit) AS actual_profit_2021,
       coalesce(sum(gross_list_value::DECIMAL(28, 4) * (1 - cap) - sales) FILTER (discount > cap), 0)
           AS upper_bound_gain,
       coalesce(-sum(profit) FILTER (deepest > cap), 0) AS lower_bound_gain,
       coalesce(-sum(profit) FILTER (discount > cap), 0) AS line_only_gain,
       count(DISTINCT order_id) FILTER (discount > cap) AS orders_lost,
       sum(sales) FILTER (deepest > cap) AS revenue_at_risk_if_all_lost
FROM (SELECT (step * 0.05)::DECIMAL(4, 2) AS cap FROM range(1, 13) AS steps(step)) LEFT JOIN line ON true
GROUP BY cap
