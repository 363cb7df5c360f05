-- uses: clean_order_lines, curated_by_basis, remove_outlier_lines
WITH lines AS (
    SELECT new.order_year, new.category, kept.upload_id IS NULL AS is_clipped,
           isfinite(old.sales) AND isfinite(old.profit) AS is_finite,
           old.sales AS old_sales, new.sales AS new_sales,
           old.profit AS old_profit, new.profit AS new_profit
    FROM clean_order_lines old
    JOIN (FROM curated_by_basis WHERE basis = 'all') new USING (upload_id, record_no)
    LEFT JOIN remove_outlier_lines kept USING (upload_id, record_no)
)
SELECT order_year, category, count(*) AS line_count,
       count(*) FILTER (is_clipped) AS clipped_lines,
       count(*) FILTER (NOT is_finite) AS infinite_lines,
       sum(if(is_finite, old_sales, 0)) AS sales_before,
       sum(if(is_finite, new_sales, 0)) AS sales_after,
       sum(if(is_finite, old_profit, 0)) AS profit_before,
       sum(if(is_finite, new_profit, 0)) AS profit_after
FROM lines
GROUP BY ALL
