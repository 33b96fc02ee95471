SELECT row_number() OVER (ORDER BY region, state, city, postal_code, country)::INT AS geography_key, *
FROM (SELECT DISTINCT country, region, state, city, postal_code FROM clean_lines)
