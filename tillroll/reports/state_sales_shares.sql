-- uses: curate_order_lines
WITH states AS (
    SELECT country, region, state, count(DISTINCT order_id) AS order_count,
           sum(sales) AS sales, sum(profit) AS profit
    FROM curate_order_lines
    GROUP BY ALL
)
SELECT *,
       sales / nullif(sum(sales) OVER (PARTITION BY country, region), 0) AS region_share,
       rank() OVER (PARTITION BY country, region ORDER BY round(sales, 6) DESC) AS sales_rank
FROM states
