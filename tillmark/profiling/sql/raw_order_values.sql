SELECT column_name, value
FROM (SELECT * EXCLUDE (load_id, loaded_at) FROM staging_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
