-- uses: curate_order_lines
SELECT order_year, order_quarter, category, revenue_band,
       count(*) AS line_count, count(*) FILTER (is_loss) AS loss_lines,
       sum(sales) AS sales, sum(profit) AS profit
FROM curate_order_lines
WHERE order_year = (SELECT max(order_year) FROM curate_order_lines)
GROUP BY ALL
