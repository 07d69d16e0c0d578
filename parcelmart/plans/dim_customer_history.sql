-- Address history per person: neighbouring orders with the same zip prefix form one version.
WITH orders AS (
    SELECT c.*, o.order_id, o.order_purchase_timestamp AS bought,
           CASE WHEN length(customer_zip_code_prefix) < 5 THEN lpad(customer_zip_code_prefix, 5, '0')
                ELSE customer_zip_code_prefix END AS zip
    FROM stg_customers c JOIN stg_orders o USING (customer_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id)
            - row_number() OVER (PARTITION BY customer_unique_id, zip ORDER BY bought, order_id) AS island
    FROM orders
), versions AS (
    SELECT customer_unique_id, min(bought) AS valid_from, min((bought, order_id)) AS start, count(*) AS orders,
           arg_max((customer_city, customer_state, customer_zip_code_prefix), (bought, order_id)) AS address
    FROM placed GROUP BY customer_unique_id, zip, island
)
SELECT customer_unique_id, row_number() OVER person AS version, address[1] AS customer_city, address[2] AS customer_state,
       address[3] AS customer_zip_code_prefix, valid_from, lead(valid_from) OVER person AS valid_to,
       lead(valid_from) OVER person IS NULL AS is_current, orders
FROM versions WINDOW person AS (PARTITION BY customer_unique_id ORDER BY start)
