-- uses: curate_order_lines
SELECT order_year, ship_mode, region, count(*) AS line_count, avg(delivery_days) AS avg_days,
       list(delivery_days ORDER BY delivery_days)[(count(*) + 1) // 2] AS median_days,
       list(delivery_days ORDER BY delivery_days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(delivery_days) AS max_days,
       count(*) FILTER (delivery_days = 0) / count(*) AS same_day_share
FROM curate_order_lines
GROUP BY order_year, ship_mode, region
