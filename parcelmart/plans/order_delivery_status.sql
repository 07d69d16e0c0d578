SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS BIGINT) AS delivery_days,
           CAST(trunc(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS BIGINT) AS days_vs_estimate,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM fact_orders WHERE order_delivered_customer_date IS NOT NULL
