WITH s AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS BIGINT) AS delivery_days,
           CAST(trunc(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS BIGINT) AS days_vs_estimate,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM fact_orders WHERE order_delivered_customer_date IS NOT NULL), m AS (
    SELECT strftime(purchase_date, '%Y-%m-01') AS purchase_month, CAST(count(*) AS BIGINT) AS delivered_orders,
           CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders
    FROM s GROUP BY 1
)
SELECT purchase_month, delivered_orders, late_orders,
       CAST(CAST((20000 * (delivered_orders - late_orders) + delivered_orders) // (2 * delivered_orders) AS DECIMAL(18, 0)) / 100
            AS DECIMAL(5, 2)) AS on_time_pct
FROM m
