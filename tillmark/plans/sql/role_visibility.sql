WITH role(role) AS (VALUES ('commercial'), ('restricted'), ('west_manager')),
place AS (SELECT role, geography_key FROM role JOIN geography_dimension ON role <> 'west_manager' OR region = 'West'),
line AS (SELECT role AS seen_by, sales, profit FROM place JOIN line_facts USING (geography_key)),
returned AS (SELECT role AS seen_by FROM place JOIN return_facts USING (geography_key))
SELECT role, role = 'commercial' AS customer_names_visible, (SELECT count(*) FROM customer_dimension) AS customer_rows,
       (SELECT count(*) FROM place WHERE place.role = role.role) AS geography_rows,
       (SELECT count(*) FROM line WHERE seen_by = role) AS line_rows,
       (SELECT count(*) FROM returned WHERE seen_by = role) AS return_rows,
       (SELECT sum(sales) FROM line WHERE seen_by = role) AS revenue,
       (SELECT sum(profit) FROM line WHERE seen_by = role) AS profit
FROM role
