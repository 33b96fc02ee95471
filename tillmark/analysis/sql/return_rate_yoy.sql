WITH day AS (
    SELECT date_key, unnest(['quarter', 'month']) AS grain, unnest([year_quarter, year_month]) AS period
    FROM calendar_days
),
line AS (SELECT *, order_date = min(order_date) OVER (PARTITION BY order_id) AS is_earliest FROM flagged_lines),
rate AS (
    SELECT grain, period, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (is_returned AND is_earliest) AS returned_orders,
           100 * returned_orders / nullif(orders, 0) AS return_rate_pct
    FROM day LEFT JOIN line ON order_date = date_key
    GROUP BY grain, period
)
SELECT rate.*, earlier.return_rate_pct AS return_rate_ly_pct, rate.return_rate_pct - return_rate_ly_pct AS yoy_change_pp
FROM rate LEFT JOIN rate AS earlier ON earlier.period = (rate.period[:4]::INT - 1) || rate.period[5:]
