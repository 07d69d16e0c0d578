WITH stage_hours AS (
    SELECT order_id, 'approval' AS stage,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0) AS BIGINT) AS hours
    FROM fact_orders WHERE order_approved_at IS NOT NULL
    UNION ALL
    SELECT order_id, 'handoff', CAST(trunc(date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0) AS BIGINT)
    FROM fact_orders WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
    UNION ALL
    SELECT order_id, 'transit', CAST(trunc(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 3600.0) AS BIGINT)
    FROM fact_orders WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT m.stage, m.observations, m.mean_hours, p.p50_hours, p.p90_hours, m.variance_hours
FROM (SELECT stage, CAST(count(*) AS BIGINT) AS observations, CAST(avg(hours) AS DOUBLE) AS mean_hours,
             CAST(var_samp(hours) AS DOUBLE) AS variance_hours FROM stage_hours GROUP BY stage) m
JOIN (
    SELECT stage, CAST(max(n) AS BIGINT) AS n,
           min(CASE WHEN n > 1 AND 100 * below >= 50 * (n - 1) THEN hours END) AS p50_hours,
           min(CASE WHEN n > 1 AND 100 * below >= 90 * (n - 1) THEN hours END) AS p90_hours
    FROM (SELECT *, rank() OVER (PARTITION BY stage ORDER BY hours) - 1 AS below, count(*) OVER (PARTITION BY stage) AS n
          FROM stage_hours WHERE hours IS NOT NULL) ranked
    GROUP BY stage) p ON p.stage = m.stage
