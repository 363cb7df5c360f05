-- uses: clean_order_lines
WITH arrivals AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           landed_at::DATE - last_day(order_date) AS days_late,
           (SELECT max(landed_at)::DATE FROM raw_order_lines) - last_day(order_date) - 1 AS observed
    FROM clean_order_lines
)
SELECT month_start, count(*) AS line_count,
       avg((days_late <= 0)::INT) FILTER (observed >= 0) AS share_after_0d,
       avg((days_late <= 7)::INT) FILTER (observed >= 7) AS share_after_7d,
       avg((days_late <= 30)::INT) FILTER (observed >= 30) AS share_after_30d,
       avg((days_late <= 90)::INT) FILTER (observed >= 90) AS share_after_90d,
       max(greatest(days_late, 0)::INT) FILTER (observed >= 90) AS days_until_complete,
       observed::INT AS days_observed
FROM arrivals
GROUP BY month_start, observed
