-- uses: curate_order_lines
SELECT grouping(order_year, region, segment, category)::INT AS rolled_up,
       order_year, region, segment, category,
       count(*) AS line_count, count(*) FILTER (is_loss) AS loss_lines,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(sales) AS sales, sum(profit) AS profit, sum(quantity)::BIGINT AS quantity,
       100 * sum(profit) / nullif(sum(sales), 0) AS margin_pct,
       avg(delivery_days) AS avg_delivery_days
FROM curate_order_lines
GROUP BY CUBE (order_year, region, segment, category)
HAVING count(*) > 0
