WITH granted AS (
    SELECT DISTINCT lower(trim(email, ' ')) AS email, nullif(lower(trim(region, ' ')), '') AS area FROM user_regions
)
SELECT email, count(DISTINCT region) AS regions_visible, count(order_id) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct
FROM granted LEFT JOIN fact_lines ON lower(region) = area
WHERE email <> ''
GROUP BY email
