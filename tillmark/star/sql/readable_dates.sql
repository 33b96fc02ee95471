SELECT text, date_format,
       CASE date_format WHEN 'M/D/YYYY' THEN try_strptime(trim(text, ' '), '%m/%d/%Y')
                        WHEN 'YYYY-MM-DD' THEN try_strptime(trim(text, ' '), '%Y-%m-%d')
                        ELSE try_strptime(trim(text, ' '), '%d-%m-%Y') END::DATE AS day
FROM (SELECT order_date AS text FROM staging_orders UNION SELECT ship_date FROM staging_orders)
JOIN (VALUES ('M/D/YYYY', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'),
             ('YYYY-MM-DD', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
             ('DD-MM-YYYY', '[0-9]{2}-[0-9]{2}-[0-9]{4}')) AS formats(date_format, shape)
  ON regexp_full_match(trim(text, ' '), shape)
WHERE day >= DATE '0001-01-01'
