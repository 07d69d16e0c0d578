WITH d AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS orders_count
    FROM fact_orders GROUP BY 1
), r AS (SELECT *, CAST(rank() OVER (ORDER BY orders_count DESC) AS INTEGER) AS day_rank FROM d)
SELECT purchase_date, orders_count, day_rank FROM r WHERE day_rank <= 10 ORDER BY day_rank, purchase_date
