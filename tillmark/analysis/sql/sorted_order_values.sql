SELECT year, region, list(value::DOUBLE ORDER BY value) AS sorted
FROM (SELECT year, region, order_id, sum(sales) AS value FROM fact_lines GROUP BY ALL)
WHERE value IS NOT NULL
GROUP BY ALL
