WITH band AS (
    SELECT sub_category, (discount - discount % 0.05)::DECIMAL(4, 2) AS start, count(*) AS lines,
           100 * sum(profit) / nullif(sum(sales), 0) AS margin
    FROM fact_lines WHERE discount IS NOT NULL GROUP BY ALL HAVING lines >= 50
)
SELECT sub_category, lag(start) OVER depth AS last_profitable_discount, start AS first_lossmaking_discount,
       lag(margin) OVER depth AS margin_at_last_profitable_pct, margin AS margin_at_first_lossmaking_pct,
       lines AS lines_in_lossmaking_band
FROM band
WINDOW depth AS (PARTITION BY sub_category ORDER BY start)
QUALIFY margin < 0 AND margin_at_last_profitable_pct >= 0
