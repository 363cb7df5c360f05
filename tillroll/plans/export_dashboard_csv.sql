-- uses: curate_order_lines
SELECT * REPLACE (
    nullif(regexp_replace(row_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS row_id,
    nullif(regexp_replace(order_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS order_id,
    nullif(regexp_replace(ship_mode, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS ship_mode,
    nullif(regexp_replace(customer_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_id,
    nullif(regexp_replace(customer_name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_name,
    nullif(regexp_replace(segment, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS segment,
    nullif(regexp_replace(country, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS country,
    nullif(regexp_replace(city, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS state,
    nullif(regexp_replace(postal_code, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS postal_code,
    nullif(regexp_replace(region, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS region,
    nullif(regexp_replace(product_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_id,
    nullif(regexp_replace(category, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS category,
    nullif(regexp_replace(sub_category, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS sub_category,
    nullif(regexp_replace(product_name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_name
)
FROM curate_order_lines
