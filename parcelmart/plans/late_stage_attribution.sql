WITH eligible AS (
    SELECT * FROM fact_orders
    WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL
), stage_hours AS (
    SELECT order_id, 'approval' AS stage,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0) AS BIGINT) AS hours
    FROM eligible WHERE order_approved_at IS NOT NULL
    UNION ALL
    SELECT order_id, 'handoff', CAST(trunc(date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0) AS BIGINT)
    FROM eligible WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
    UNION ALL
    SELECT order_id, 'transit', CAST(trunc(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 3600.0) AS BIGINT)
    FROM eligible WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
medians AS (
    SELECT max(CASE WHEN stage = 'approval' THEN p50 END) AS m_a, max(CASE WHEN stage = 'handoff' THEN p50 END) AS m_h,
           max(CASE WHEN stage = 'transit' THEN p50 END) AS m_t
    FROM (
    SELECT stage, CAST(max(n) AS BIGINT) AS n,
           min(CASE WHEN n > 1 AND 100 * below >= 50 * (n - 1) THEN hours END) AS p50
    FROM (SELECT *, rank() OVER (PARTITION BY stage ORDER BY hours) - 1 AS below, count(*) OVER (PARTITION BY stage) AS n
          FROM stage_hours WHERE hours IS NOT NULL) ranked
    GROUP BY stage) p
), late AS (
    SELECT order_id,
           CAST(trunc(date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0) AS BIGINT) AS approval_hours,
           CAST(trunc(date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0) AS BIGINT) AS handoff_hours,
           CAST(trunc(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 3600.0) AS BIGINT) AS transit_hours
    FROM eligible WHERE order_delivered_customer_date > order_estimated_delivery_date
), scored AS (
    SELECT l.*, approval_hours - m_a AS ea, handoff_hours - m_h AS eh, transit_hours - m_t AS et
    FROM late l CROSS JOIN medians
)
SELECT order_id, approval_hours, handoff_hours, transit_hours,
       CASE WHEN ea = greatest(ea, eh, et) THEN 'approval' WHEN eh = greatest(ea, eh, et) THEN 'handoff'
            WHEN et = greatest(ea, eh, et) THEN 'transit' END AS attributed_stage,
       greatest(ea, eh, et) AS excess_hours
FROM scored
