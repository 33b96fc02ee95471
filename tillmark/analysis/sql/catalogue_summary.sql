SELECT count(*) AS total_products, count(*) FILTER (profit < 0) AS loss_making_products,
       100 * loss_making_products / nullif(total_products, 0) AS pct_loss_making,
       sum(profit) FILTER (profit < 0) AS total_loss, sum(revenue) FILTER (profit < 0) AS revenue_at_a_loss,
       min(product_rank) FILTER (running * 5 >= all_revenue * 4) AS products_to_reach_80pct,
       100 * products_to_reach_80pct / nullif(total_products, 0) AS pct_of_catalogue
FROM ranked_products
