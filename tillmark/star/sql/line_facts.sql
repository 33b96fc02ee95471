SELECT order_id, order_date AS date_key, customer_key, product_key, geography_key, ship_date, ship_mode,
       ship_date_invalid, sales, quantity, discount, profit, gross_list_value, discount_value, is_loss_making,
       is_returned
FROM flagged_lines AS line
JOIN geography_dimension AS place
  ON line.postal_code = place.postal_code
 AND line.country IS NOT DISTINCT FROM place.country AND line.region IS NOT DISTINCT FROM place.region
 AND line.state IS NOT DISTINCT FROM place.state AND line.city IS NOT DISTINCT FROM place.city
