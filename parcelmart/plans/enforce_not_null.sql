SELECT 'stg_orders' AS table_name, 'order_status' AS column_name,
       CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count,
       count(*) FILTER (WHERE order_status IS NULL) = 0 AS passed FROM stg_orders
UNION ALL
SELECT 'stg_products', 'product_category_name', CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT),
       count(*) FILTER (WHERE product_category_name IS NULL) = 0 FROM stg_products
UNION ALL
SELECT 'dim_product', 'product_category', CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT),
       count(*) FILTER (WHERE product_category IS NULL) = 0 FROM dim_product
