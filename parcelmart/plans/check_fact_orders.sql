SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT order_sk) AS BIGINT) AS distinct_sk,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_natural_key,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_orders) AS source_orders, CAST(count(*) AS BIGINT) AS marts_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_orders) - CAST(count(*) AS BIGINT) AS diff,
       CAST(count(*) FILTER (WHERE order_sk IS NULL) AS BIGINT) AS null_order_sk,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
       CAST(count(*) FILTER (WHERE customer_sk IS NULL) AS BIGINT) AS null_customer_sk,
       CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_order_status,
       CAST(count(*) FILTER (WHERE purchase_date_sk IS NULL) AS BIGINT) AS null_purchase_date_sk,
       CAST(count(*) FILTER (WHERE estimated_delivery_date_sk IS NULL) AS BIGINT) AS null_estimated_date_sk,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_purchase_ts,
       CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_estimated_ts,
       CAST(count(*) FILTER (WHERE approved_date_sk IS NULL) AS BIGINT) AS null_approved_sk,
       CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_approved_ts,
       CAST(count(*) FILTER (WHERE delivered_carrier_date_sk IS NULL) AS BIGINT) AS null_carrier_sk,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_carrier_ts,
       CAST(count(*) FILTER (WHERE delivered_customer_date_sk IS NULL) AS BIGINT) AS null_customer_sk_date,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_customer_ts,
       CAST(count(*) FILTER (WHERE customer_sk IS NULL OR customer_sk NOT IN (SELECT customer_sk FROM dim_customer)) AS BIGINT) AS orphan_count,
       CAST(count(*) FILTER (WHERE purchase_date_sk IS NULL OR purchase_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_purchase_date,
       CAST(count(*) FILTER (WHERE estimated_delivery_date_sk IS NULL OR estimated_delivery_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_estimated_date,
       CAST(count(*) FILTER (WHERE approved_date_sk IS NOT NULL AND approved_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_approved_date,
       CAST(count(*) FILTER (WHERE delivered_carrier_date_sk IS NOT NULL AND delivered_carrier_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_carrier_date,
       CAST(count(*) FILTER (WHERE delivered_customer_date_sk IS NOT NULL AND delivered_customer_date_sk NOT IN (SELECT date_sk FROM dim_date)) AS BIGINT) AS orphan_customer_date
FROM fact_orders
