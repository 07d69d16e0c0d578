SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(customer_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_id) > 32) AS BIGINT) AS violations FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_unique_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(customer_unique_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_unique_id) > 32) AS BIGINT) AS violations FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(5 AS INTEGER) AS max_length, CAST(max(length(customer_zip_code_prefix)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_zip_code_prefix) > 5) AS BIGINT) AS violations FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_city' AS column_name, CAST(64 AS INTEGER) AS max_length, CAST(max(length(customer_city)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_city) > 64) AS BIGINT) AS violations FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_state' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(max(length(customer_state)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_state) > 2) AS BIGINT) AS violations FROM stg_customers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(seller_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(seller_id) > 32) AS BIGINT) AS violations FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(5 AS INTEGER) AS max_length, CAST(max(length(seller_zip_code_prefix)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(seller_zip_code_prefix) > 5) AS BIGINT) AS violations FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_city' AS column_name, CAST(64 AS INTEGER) AS max_length, CAST(max(length(seller_city)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(seller_city) > 64) AS BIGINT) AS violations FROM stg_sellers
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_state' AS column_name, CAST(2 AS INTEGER) AS max_length, CAST(max(length(seller_state)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(seller_state) > 2) AS BIGINT) AS violations FROM stg_sellers
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(order_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(order_id) > 32) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(customer_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(customer_id) > 32) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, CAST(16 AS INTEGER) AS max_length, CAST(max(length(order_status)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(order_status) > 16) AS BIGINT) AS violations FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(order_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(order_id) > 32) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'product_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(product_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(product_id) > 32) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS table_name, 'seller_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(seller_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(seller_id) > 32) AS BIGINT) AS violations FROM stg_order_items
UNION ALL
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, CAST(32 AS INTEGER) AS max_length, CAST(max(length(product_id)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(product_id) > 32) AS BIGINT) AS violations FROM stg_products
UNION ALL
SELECT 'stg_products' AS table_name, 'product_category_name' AS column_name, CAST(64 AS INTEGER) AS max_length, CAST(max(length(product_category_name)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(product_category_name) > 64) AS BIGINT) AS violations FROM stg_products
UNION ALL
SELECT 'stg_product_category_translation' AS table_name, 'product_category_name' AS column_name, CAST(64 AS INTEGER) AS max_length, CAST(max(length(product_category_name)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(product_category_name) > 64) AS BIGINT) AS violations FROM stg_product_category_translation
UNION ALL
SELECT 'stg_product_category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(64 AS INTEGER) AS max_length, CAST(max(length(product_category_name_english)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(product_category_name_english) > 64) AS BIGINT) AS violations FROM stg_product_category_translation
