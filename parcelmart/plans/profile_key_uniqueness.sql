SELECT 'order_headers' AS table_name, 'order_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS duplicate_count FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS duplicate_count FROM order_items
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS duplicate_count FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT seller_id) AS BIGINT) AS duplicate_count FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT product_id) AS BIGINT) AS duplicate_count FROM products
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT product_category_name) AS BIGINT) AS duplicate_count FROM category_names
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS duplicate_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT review_id) AS BIGINT) AS duplicate_count FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS duplicate_count FROM geolocation
