WITH o AS (
    SELECT * FROM fact_orders
    WHERE order_delivered_customer_date IS NOT NULL OR lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT unnest(generate_series(
        CAST(min(order_purchase_timestamp) AS DATE)::TIMESTAMP,
        CAST(greatest(max(order_purchase_timestamp), max(order_approved_at), max(order_delivered_carrier_date),
                      max(order_delivered_customer_date)) AS DATE)::TIMESTAMP, INTERVAL 1 DAY)) AS d
    FROM o
), waiting AS (
    SELECT d, CASE WHEN order_delivered_carrier_date < d + INTERVAL 1 DAY THEN 'transit'
                   WHEN order_approved_at < d + INTERVAL 1 DAY THEN 'handoff' ELSE 'approval' END AS stage,
           order_estimated_delivery_date < d + INTERVAL 1 DAY AS late
    FROM days JOIN o ON order_purchase_timestamp < d + INTERVAL 1 DAY
                    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= d + INTERVAL 1 DAY)
)
SELECT CAST(days.d AS DATE) AS day, s.stage, CAST(count(w.d) AS BIGINT) AS waiting, CAST(count(*) FILTER (WHERE w.late) AS BIGINT) AS overdue
FROM days CROSS JOIN (VALUES ('approval'), ('handoff'), ('transit')) AS s(stage)
LEFT JOIN waiting w ON w.d = days.d AND w.stage = s.stage
GROUP BY 1, 2
