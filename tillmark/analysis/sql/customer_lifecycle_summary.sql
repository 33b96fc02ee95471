SELECT CASE WHEN 3 IN (r_score, f_score) THEN 'Needs attention'
            WHEN r_score < 3 THEN if(f_score < 3, 'Champions', 'New / promising')
            ELSE if(f_score < 3, 'At risk', 'Lost') END AS stage,
       count(*) AS customers, 100 * customers / sum(customers) OVER () AS pct_of_customers,
       sum(monetary) AS revenue, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_revenue,
       sum(profit) AS profit, avg(recency_days) AS avg_days_since_last_order, avg(frequency) AS avg_orders
FROM customer_rfm
GROUP BY 1
