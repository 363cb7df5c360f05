-- uses: curate_order_lines
WITH lines AS (
    SELECT *, count(product_name) OVER (PARTITION BY category, product_id, product_name) AS uses
    FROM curate_order_lines
    WHERE product_id IS NOT NULL
), products AS (
    SELECT category, product_id,
           first(product_name ORDER BY uses DESC, product_name) AS product_name,
           count(*) AS line_count, sum(sales) AS sales, sum(profit) AS profit
    FROM lines
    GROUP BY category, product_id
)
SELECT category, side,
       row_number() OVER (
           PARTITION BY category, side
           ORDER BY if(side = 'top', -1, 1) * round(profit, 6), product_id
       )::INT AS rank_no,
       product_id, product_name, line_count, sales, profit
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM products)
QUALIFY rank_no <= 10
