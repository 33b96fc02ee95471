SELECT trim(order_id, ' ') AS order_id, min(trim(return_status, ' ')) AS return_status
FROM staging_returns
WHERE trim(order_id, ' ') <> ''
GROUP BY 1
