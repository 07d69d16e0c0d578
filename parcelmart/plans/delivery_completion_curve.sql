-- Share of each month's orders delivered within so many days; orders under way leave at the latest known delivery.
WITH waits AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS purchase_month, order_delivered_customer_date IS NOT NULL AS arrived,
           trunc(epoch(coalesce(order_delivered_customer_date, (SELECT max(order_delivered_customer_date) FROM fact_orders))
                       - order_purchase_timestamp) / 86400)::BIGINT AS days
    FROM fact_orders
    WHERE order_delivered_customer_date IS NOT NULL OR lower(order_status) NOT IN ('canceled', 'unavailable')
), steps AS (
    SELECT purchase_month, days, count(*) AS delivered,
           (SELECT count(*) FROM waits w WHERE w.purchase_month = d.purchase_month AND w.days >= d.days) AS at_risk
    FROM waits d WHERE arrived GROUP BY purchase_month, days
)
SELECT purchase_month, days, at_risk, delivered,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY purchase_month ORDER BY days) AS delivered_share
FROM steps
