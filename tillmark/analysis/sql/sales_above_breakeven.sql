SELECT sub_category, year, breakeven_cap, count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit,
       100 * sum(profit) / nullif(revenue, 0) AS margin_pct, revenue + sum(gain) AS revenue_at_cap,
       sum(profit) + sum(gain) AS profit_at_cap, 100 * profit_at_cap / nullif(revenue_at_cap, 0) AS margin_at_cap_pct
FROM (SELECT *, coalesce(gross_list_value::DECIMAL(28, 4) * (1 - breakeven_cap) - sales, 0) AS gain
      FROM fact_lines JOIN subcategory_breakeven USING (sub_category))
WHERE discount > breakeven_cap
GROUP BY sub_category, year, breakeven_cap
