WITH banded AS (
    SELECT *, floor(discount * 10)::INT AS tenths, unnest(['ten_point', 'level']) AS scheme,
           unnest([CASE WHEN discount = 0 THEN '00%' WHEN tenths = 0 THEN '00-9%'
                        ELSE tenths || '0-' || tenths || '9%' END,
                   ['a under 20%', 'b 20-29%', 'c 30-39%', 'd 40-49%', 'e 50%+'][least(greatest(tenths, 1), 5)]])
               AS band
    FROM fact_lines WHERE discount IS NOT NULL
)
SELECT scheme, band, count(*) AS lines, 100 * lines / sum(lines) OVER (PARTITION BY scheme) AS pct_of_lines,
       sum(sales) AS revenue, sum(profit) AS profit, 100 * sum(profit) / nullif(revenue, 0) AS margin_pct
FROM banded
GROUP BY scheme, band
HAVING scheme = 'level' OR lines >= 1000
