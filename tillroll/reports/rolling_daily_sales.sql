-- uses: curate_order_lines
SELECT day.region, day.order_date,
       sum(line.sales) FILTER (line.order_date = day.order_date) AS sales,
       sum(line.sales) FILTER (line.order_date > day.order_date - 7) AS sales_7d,
       sum(line.sales) AS sales_28d,
       count(DISTINCT line.customer_id) AS customers_28d
FROM (SELECT DISTINCT region, order_date FROM curate_order_lines) AS day
JOIN curate_order_lines line
    ON line.region IS NOT DISTINCT FROM day.region
    AND line.order_date BETWEEN day.order_date - 27 AND day.order_date
GROUP BY day.region, day.order_date
