WITH ranked AS (
    SELECT revenue, row_number() OVER (ORDER BY revenue DESC) AS place, count(*) OVER () AS everyone
    FROM customer_lifetimes
)
SELECT top_pct, count(place) AS customers, sum(revenue) AS revenue,
       100 * sum(revenue) / nullif((SELECT sum(revenue) FROM ranked), 0) AS pct_of_revenue
FROM unnest([1, 10, 20, 50]) AS shares(top_pct) LEFT JOIN ranked ON 100 * place <= everyone * top_pct
GROUP BY top_pct
