-- uses: curate_order_lines
WITH levels AS (
    SELECT CASE grouping(category, sub_category)
               WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END AS row_level,
           category, sub_category,
           count(*) AS line_count, sum(sales) AS sales, sum(profit) AS profit
    FROM curate_order_lines
    GROUP BY ROLLUP (category, sub_category)
    HAVING count(*) > 0
)
SELECT child.*,
       100 * child.profit / nullif(child.sales, 0) AS margin_pct,
       child.sales / nullif(parent.sales, 0) AS share_of_parent
FROM levels child
LEFT JOIN levels parent
    ON (child.row_level = 'category' AND parent.row_level = 'total')
    OR (child.row_level = 'sub_category' AND parent.row_level = 'category'
        AND child.category IS NOT DISTINCT FROM parent.category)
