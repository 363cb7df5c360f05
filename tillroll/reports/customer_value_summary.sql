-- uses: curate_order_lines
WITH lines AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM curate_order_lines
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       first(customer_name ORDER BY order_date DESC, customer_name)
           FILTER (customer_name IS NOT NULL) AS customer_name,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       ((SELECT max(order_date) FROM curate_order_lines) - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(sales) AS sales, sum(profit) AS profit,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM lines
GROUP BY customer_id
