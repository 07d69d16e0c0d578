WITH c AS (
    SELECT *, coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS known
    FROM fact_orders WHERE lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
), f AS (
    SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_sk ORDER BY order_purchase_timestamp, order_id) = 1
), people AS (
    SELECT CAST(trunc(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS BIGINT) AS delay,
           EXISTS (SELECT 1 FROM c WHERE c.customer_sk = f.customer_sk AND c.order_id <> f.order_id
                   AND c.order_purchase_timestamp > f.known AND c.order_purchase_timestamp <= f.known + INTERVAL 120 DAY) AS again
    FROM f WHERE known + INTERVAL 120 DAY <= (SELECT max(order_purchase_timestamp) FROM fact_orders)
)
SELECT CASE WHEN delay IS NULL THEN 'not delivered' WHEN delay <= -7 THEN '<=-7' WHEN delay <= -1 THEN '-6..-1'
            WHEN delay = 0 THEN '0' WHEN delay <= 6 THEN '1..6' ELSE '>=7' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS returned,
       CAST(100.0 * count(*) FILTER (WHERE again) / count(*) AS DOUBLE) AS return_pct
FROM people GROUP BY 1
