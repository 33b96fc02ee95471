SELECT if(high_revenue, if(high_margin, '1 high rev / high margin', '2 HIGH REV / LOW MARGIN'),
          if(high_margin, '3 low rev / high margin', '4 low rev / low margin')) AS quadrant,
       count(*) AS products, sum(revenue) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct, avg(avg_discount_pct) AS avg_discount_pct
FROM products_against_medians
GROUP BY 1
