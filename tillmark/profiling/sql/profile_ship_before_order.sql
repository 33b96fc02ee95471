SELECT row_id, order_id, order_date, ship_date, (read_order_date - read_ship_date)::INT AS days_early
FROM classified_orders
WHERE read_ship_date < read_order_date
