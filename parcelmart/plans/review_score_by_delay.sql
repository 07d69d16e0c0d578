WITH r AS (
    SELECT DISTINCT * FROM order_reviews
), valid AS (
    SELECT order_id, CAST(trim(review_score) AS INTEGER) AS score FROM r
    WHERE trim(review_score) IN ('1', '2', '3', '4', '5')
), joined AS (
    SELECT v.score,
           CAST(trunc(date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400.0) AS BIGINT) AS delay
    FROM valid v JOIN stg_orders o ON o.order_id = v.order_id
)
SELECT CASE WHEN delay IS NULL THEN 'not delivered' WHEN delay <= -7 THEN '<=-7' WHEN delay <= -1 THEN '-6..-1'
            WHEN delay = 0 THEN '0' WHEN delay <= 6 THEN '1..6' ELSE '>=7' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS reviews, CAST(avg(score) AS DOUBLE) AS avg_score,
       CAST(100.0 * count(*) FILTER (WHERE score = 1) / count(*) AS DOUBLE) AS one_star_pct
FROM joined GROUP BY 1
