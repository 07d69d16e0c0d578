WITH ids AS (
    SELECT order_id FROM order_headers UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
), it AS (
    SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20, 2)) AS items_total FROM stg_order_items GROUP BY 1
), pay AS (
    SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(10, 2))) AS DECIMAL(20, 2)) AS payments_total,
           CAST(count(*) AS BIGINT) AS payment_rows
    FROM order_payments GROUP BY 1
)
SELECT ids.order_id, it.items_total, pay.payments_total, CAST(COALESCE(pay.payment_rows, 0) AS BIGINT) AS payment_rows,
       CASE WHEN pay.payments_total IS NULL THEN 'no_payments' WHEN it.items_total IS NULL THEN 'no_items'
            WHEN abs(it.items_total - pay.payments_total) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM ids LEFT JOIN it ON it.order_id = ids.order_id LEFT JOIN pay ON pay.order_id = ids.order_id
