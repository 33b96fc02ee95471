SELECT unnest([1, 2, 3]) AS step_no, unnest(['Gross revenue', 'Returns', 'Net revenue']) AS step,
       unnest([coalesce(gross_revenue, 0), -returned_revenue, coalesce(net_revenue, 0)]) AS revenue,
       unnest([coalesce(gross_profit, 0), -returned_profit, coalesce(net_profit, 0)]) AS profit
FROM returns_net_bridge
WHERE year IS NULL
