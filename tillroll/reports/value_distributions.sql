-- uses: curate_order_lines
WITH cells AS (
    SELECT unnest(['revenue_band', 'discount_band', 'is_loss', 'order_year', 'category'])
               AS dimension,
           unnest([revenue_band, discount_band, is_loss::VARCHAR, order_year::VARCHAR, category])
               AS dimension_value
    FROM curate_order_lines
)
SELECT dimension, dimension_value,
       row_number() OVER (PARTITION BY dimension ORDER BY dimension_value NULLS FIRST) AS sort_no,
       count(*) AS line_count
FROM cells
GROUP BY dimension, dimension_value
