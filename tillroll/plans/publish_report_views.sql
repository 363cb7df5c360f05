-- uses: curated_by_basis
WITH cells AS (
    SELECT CASE basis WHEN 'baseline' THEN 1 ELSE 2 END AS publication_no,
           unnest(['revenue_band', 'discount_band', 'is_loss', 'order_year', 'category'])
               AS dimension,
           unnest([revenue_band, discount_band, is_loss::VARCHAR, order_year::VARCHAR, category])
               AS dimension_value
    FROM curated_by_basis
    WHERE basis = 'all' OR landed_at < '2024-01-01'
)
SELECT publication_no, dimension, dimension_value,
       row_number() OVER (
           PARTITION BY publication_no, dimension ORDER BY dimension_value NULLS FIRST
       ) AS sort_no,
       count(*) AS line_count
FROM cells
GROUP BY publication_no, dimension, dimension_value
