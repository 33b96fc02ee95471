WITH ranked AS (
    SELECT revenue, profit, row_number() OVER (ORDER BY revenue DESC, customer_id) AS place,
           count(*) OVER () AS everyone
    FROM customer_lifetimes
)
SELECT top_pct, count(place) AS customers, sum(profit) AS profit,
       100 * sum(profit) / nullif((SELECT sum(profit) FROM ranked), 0) AS pct_of_profit,
       100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct, count(*) FILTER (profit < 0) AS loss_making_customers
FROM unnest([1, 10, 20, 50]) AS shares(top_pct) LEFT JOIN ranked ON 100 * place <= everyone * top_pct
GROUP BY top_pct
