-- uses: curate_order_lines
WITH lines AS (
    SELECT customer_id, order_date, sales,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM curate_order_lines
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(sales) AS sales
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
