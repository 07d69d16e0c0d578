-- Hand-offs after the shipping limit, and late deliveries that followed them, per seller.
WITH shipments AS (
    SELECT seller_id, order_sk, order_delivered_carrier_date AS handed, min(i.shipping_limit_date) AS due,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
    FROM fact_order_items i JOIN fact_orders USING (order_sk) JOIN dim_seller USING (seller_sk) GROUP BY ALL
), counts AS (
    SELECT seller_id, count(*) AS shipments, count(handed) AS handed_over, count(*) FILTER (WHERE handed > due) AS missed_limit,
           count(*) FILTER (WHERE late) AS late_deliveries, count(*) FILTER (WHERE late AND handed > due) AS late_after_miss
    FROM shipments GROUP BY seller_id
)
SELECT seller_id, shipments, handed_over, missed_limit,
       CASE WHEN handed_over > 0 THEN ((20000 * missed_limit + handed_over) // (2 * handed_over) / 100)::DECIMAL(5, 2) END AS missed_pct,
       late_deliveries, late_after_miss
FROM counts
