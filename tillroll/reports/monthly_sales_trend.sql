-- uses: curate_order_lines
WITH lines AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sales, profit
    FROM curate_order_lines
), grid AS (
    SELECT category,
           unnest((
               SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
               FROM lines
           ))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM lines)
), months AS (
    SELECT grid.category, grid.month_start, count(sales) AS line_count,
           coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
    FROM grid
    LEFT JOIN lines
        ON lines.category IS NOT DISTINCT FROM grid.category
        AND lines.month_start = grid.month_start
    GROUP BY ALL
)
SELECT *,
       lag(sales, 1) OVER (PARTITION BY category ORDER BY month_start) AS sales_prev_month,
       lag(sales, 12) OVER (PARTITION BY category ORDER BY month_start) AS sales_prev_year,
       sum(sales) OVER (PARTITION BY category, year(month_start) ORDER BY month_start) AS sales_ytd
FROM months
