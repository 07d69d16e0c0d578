SELECT 'stg_customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stg_sellers' AS table_name, seller_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_sellers GROUP BY seller_id HAVING seller_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stg_orders' AS table_name, order_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stg_order_items' AS table_name, order_id || '-' || CAST(order_item_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_order_items GROUP BY order_id || '-' || CAST(order_item_id AS VARCHAR) HAVING order_id || '-' || CAST(order_item_id AS VARCHAR) IS NULL OR count(*) > 1
UNION ALL
SELECT 'stg_products' AS table_name, product_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stg_product_category_translation' AS table_name, min(product_category_name) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_product_category_translation GROUP BY strip_accents(lower(product_category_name)) HAVING strip_accents(lower(product_category_name)) IS NULL OR count(*) > 1
