WITH s AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS BIGINT) AS delivery_days,
           CAST(trunc(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS BIGINT) AS days_vs_estimate,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM fact_orders WHERE order_delivered_customer_date IS NOT NULL), obs AS (
    SELECT DISTINCT i.order_sk, p.product_category, st.delivery_days, st.is_late
    FROM fact_order_items i JOIN dim_product p ON p.product_sk = i.product_sk
    JOIN fact_orders f ON f.order_sk = i.order_sk JOIN s st ON st.order_id = f.order_id
)
SELECT o.product_category, CAST(count(*) AS BIGINT) AS observations, CAST(avg(delivery_days) AS DOUBLE) AS avg_delivery_days,
       CAST(100.0 * count(*) FILTER (WHERE is_late) / count(*) AS DOUBLE) AS late_pct,
       min(w.avg_weight_g) AS avg_weight_g
FROM obs o LEFT JOIN (SELECT product_category, CAST(avg(product_weight_g) AS DOUBLE) AS avg_weight_g
                      FROM dim_product GROUP BY 1) w ON w.product_category = o.product_category
GROUP BY o.product_category
