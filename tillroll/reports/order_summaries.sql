-- uses: curate_order_lines
SELECT order_id, min(customer_id) AS customer_id,
       min(order_date) AS order_date, max(ship_date) AS last_ship_date,
       (max(ship_date) - min(order_date))::INT AS processing_days,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (is_loss) AS loss_lines,
       sum(sales) AS sales, sum(profit) AS profit, sum(quantity)::BIGINT AS quantity
FROM curate_order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
