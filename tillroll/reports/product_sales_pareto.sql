-- uses: curate_order_lines
WITH products AS (
    SELECT product_id, sum(sales) AS sales
    FROM curate_order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT *, row_number() OVER ranking AS rank_no, sum(sales) OVER ranking AS cumulative_sales,
       cumulative_sales / nullif(sum(sales) OVER (), 0) AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY round(sales, 6) DESC, product_id)
