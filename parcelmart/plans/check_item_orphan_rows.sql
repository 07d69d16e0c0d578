SELECT order_id, order_item_id, shipping_limit_date, shipping_limit_date_sk
FROM fact_order_items
WHERE shipping_limit_date_sk IS NULL OR shipping_limit_date_sk NOT IN (SELECT date_sk FROM dim_date)
