-- Staged orders and lines that the facts lack, once per missing parent.
WITH dropped AS (
    SELECT * FROM stg_order_items i
    WHERE NOT EXISTS (FROM fact_order_items f WHERE f.order_id = i.order_id AND f.order_item_id = i.order_item_id)
)
SELECT 'fact_orders' AS fact, order_id, NULL::BIGINT AS order_item_id, 'customer' AS missing_parent, customer_id AS missing_id
FROM stg_orders WHERE order_id NOT IN (SELECT order_id FROM fact_orders)
UNION ALL
SELECT 'fact_order_items', order_id, order_item_id, 'order', order_id FROM dropped WHERE order_id NOT IN (SELECT order_id FROM fact_orders)
UNION ALL
SELECT 'fact_order_items', order_id, order_item_id, 'seller', seller_id FROM dropped WHERE seller_id NOT IN (SELECT seller_id FROM dim_seller)
UNION ALL
SELECT 'fact_order_items', order_id, order_item_id, 'product', product_id FROM dropped
WHERE product_id NOT IN (SELECT product_id FROM dim_product)
