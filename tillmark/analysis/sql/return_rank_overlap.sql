WITH cell AS (
    SELECT category, sub_category, sum(sales) AS revenue,
           100 * count(DISTINCT order_id) FILTER (is_returned) / count(DISTINCT order_id) AS return_rate_pct,
           coalesce(sum(sales) FILTER (is_returned), 0) AS returned_revenue,
           sum(profit) - coalesce(sum(profit) FILTER (is_returned), 0) AS net_profit,
           100 * net_profit / nullif(revenue - returned_revenue, 0) AS net_margin_pct,
           rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
           rank() OVER (ORDER BY return_rate_pct DESC)::INT AS return_rate_rank
    FROM flagged_lines GROUP BY category, sub_category
)
SELECT *, if(revenue_rank <= 6 AND return_rate_rank <= 6, 'TOP SELLER + HIGH RETURNS', '') AS flag FROM cell
