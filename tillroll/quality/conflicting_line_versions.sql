-- uses: clean_order_lines
SELECT order_id, row_id, count(*) AS version_count, count(DISTINCT upload_id) AS upload_count,
       concat_ws(
           ',',
           if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
           if(count(DISTINCT [ship_date]) > 1, 'ship_date', NULL),
           if(count(DISTINCT [ship_mode]) > 1, 'ship_mode', NULL),
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
           if(count(DISTINCT [segment]) > 1, 'segment', NULL),
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [city]) > 1, 'city', NULL),
           if(count(DISTINCT [state]) > 1, 'state', NULL),
           if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL),
           if(count(DISTINCT [region]) > 1, 'region', NULL),
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [category]) > 1, 'category', NULL),
           if(count(DISTINCT [sub_category]) > 1, 'sub_category', NULL),
           if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
           if(count(DISTINCT [sales]) > 1, 'sales', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [discount]) > 1, 'discount', NULL),
           if(count(DISTINCT [profit]) > 1, 'profit', NULL)
       ) AS differing_fields
FROM clean_order_lines
WHERE order_id IS NOT NULL AND row_id IS NOT NULL
GROUP BY order_id, row_id
HAVING count(*) > 1
