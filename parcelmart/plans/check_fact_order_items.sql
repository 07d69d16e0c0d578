SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_item_sk) AS BIGINT) AS distinct_sk,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_order_items) AS source_items, CAST(count(*) AS BIGINT) AS marts_items,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_order_items) - CAST(count(*) AS BIGINT) AS diff,
       CAST(count(DISTINCT order_id || '-' || CAST(order_item_id AS VARCHAR)) AS BIGINT) AS composite_count,
       CAST(count(*) FILTER (WHERE order_item_sk IS NULL) AS BIGINT) AS null_sk,
       CAST(count(*) FILTER (WHERE order_sk IS NULL) AS BIGINT) AS null_order_sk,
       CAST(count(*) FILTER (WHERE seller_sk IS NULL) AS BIGINT) AS null_seller_sk,
       CAST(count(*) FILTER (WHERE product_sk IS NULL) AS BIGINT) AS null_product_sk,
       CAST(count(*) FILTER (WHERE shipping_limit_date_sk IS NULL) AS BIGINT) AS null_ship_date_sk,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
       CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_order_item_id,
       CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_ship_date_ts,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_freight,
       CAST(count(*) FILTER (WHERE order_sk IS NULL OR order_sk NOT IN (SELECT order_sk FROM fact_orders)) AS BIGINT) AS orphan_order_sk,
       CAST(count(*) FILTER (WHERE seller_sk IS NULL OR seller_sk NOT IN (SELECT seller_sk FROM dim_seller)) AS BIGINT) AS orphan_seller_sk,
       CAST(count(*) FILTER (WHERE product_sk IS NULL OR product_sk NOT IN (SELECT product_sk FROM dim_product)) AS BIGINT) AS orphan_product_sk,
       CAST(count(*) FILTER (WHERE shipping_limit_date_sk IS NULL OR shipping_limit_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_ship_date
FROM fact_order_items
