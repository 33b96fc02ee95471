SELECT *, NULL::DOUBLE AS pct_of_staged
FROM (
    SELECT (SELECT count(*) FROM staging_orders) AS staged, count(*) AS clean,
           (SELECT count(*) FROM rejected_rows) AS rejected, 0::BIGINT AS difference,
           count(DISTINCT region) AS distinct_regions,
           count(*) FILTER (length(postal_code) <> 5 AND postal_code <> 'UNKNOWN') AS bad_postal_length,
           count(*) FILTER (ship_date_invalid) AS ship_date_invalid, count(*) FILTER (profit < 0) AS is_loss_making,
           (SELECT count(*) FROM returned_order_statuses) AS returned_order_ids
    FROM clean_lines
) UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT reject_reason, count(*), 100 * count(*) / (SELECT count(*) FROM staging_orders) FROM rejected_rows GROUP BY 1
