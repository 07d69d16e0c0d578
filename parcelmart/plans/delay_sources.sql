-- Share of the variation of each stage's hours that lies between the groups of each factor, by deviations from means.
WITH seen AS (
    SELECT DISTINCT order_sk, seller_sk, product_category FROM fact_order_items JOIN dim_product USING (product_sk)
), observed AS (
    SELECT seller_sk::VARCHAR AS seller, product_category AS category, strftime(order_purchase_timestamp, '%Y-%m') AS month,
           upper(trim(seller_state)) || '>' || upper(trim(customer_state)) AS route,
           trunc(epoch(order_approved_at - order_purchase_timestamp) / 3600) AS approval,
           trunc(epoch(order_delivered_carrier_date - order_approved_at) / 3600) AS handoff,
           trunc(epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600) AS transit,
           trunc(epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600) AS total
    FROM seen JOIN fact_orders USING (order_sk) JOIN dim_seller USING (seller_sk) JOIN stg_customers USING (customer_id)
), long AS (
    SELECT * FROM (UNPIVOT (SELECT * FROM observed) ON seller, category, route, month INTO NAME factor VALUE value)
), hours AS (
    SELECT * FROM (UNPIVOT (SELECT * FROM long) ON approval, handoff, transit, total INTO NAME stage VALUE hours)
), deviations AS (
    SELECT stage, factor, value, hours - avg(hours) OVER (PARTITION BY stage, factor) AS overall,
           hours - avg(hours) OVER (PARTITION BY stage, factor, value) AS within
    FROM hours
), sums AS (
    SELECT stage, factor, count(*) AS n, count(DISTINCT value) AS g, sum(overall * overall) AS t, sum(within * within) AS w
    FROM deviations GROUP BY stage, factor
)
SELECT stage, factor, n AS observations, g AS groups, CASE WHEN t > 0 THEN 1 - w / t END AS explained_share,
       CASE WHEN t > 0 AND n > g THEN 1 - (w / (n - g)) / (t / (n - 1)) END AS adjusted_share
FROM sums
