WITH sheet AS (
    SELECT map.region, try_cast(regexp_extract(trim(year, ' '), '^[0-9]{4}$') AS INT) AS year,
           try_cast(regexp_extract(trim(revenue_target, ' '), '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(16, 2))
               AS raw_target_as_supplied,
           coalesce(nullif(trim(units, ' '), ''), 'units') AS supplied_units,
           nullif(trim(owner, ' '), '') AS supplied_owner,
           try_cast(raw_target_as_supplied::DECIMAL(28, 2) * if(supplied_units = '000s', 1000, 1) AS DECIMAL(16, 2))
               AS amount
    FROM staging_targets AS raw JOIN region_map AS map ON trim(raw.region, ' ') = map.raw_region
)
SELECT region, year, amount AS revenue_target, raw_target_as_supplied, supplied_units, supplied_owner
FROM sheet
WHERE year IS NOT NULL AND amount IS NOT NULL
QUALIFY count(DISTINCT amount) OVER (PARTITION BY region, year) = 1
    AND row_number() OVER (PARTITION BY region, year ORDER BY supplied_units, supplied_owner) = 1
