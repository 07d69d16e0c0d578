-- Every count-based column of the six post-build checks as (model, check, observed, expected, passed).
-- {check_*} placeholders are the statements in the files of those names.
WITH
checks AS (
    SELECT 'dim_customer' AS model, * FROM (UNPIVOT ({check_dim_customer}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, * FROM (UNPIVOT ({check_dim_date}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
    UNION ALL BY NAME
    SELECT 'dim_product' AS model, * FROM (UNPIVOT ({check_dim_product}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
    UNION ALL BY NAME
    SELECT 'dim_seller' AS model, * FROM (UNPIVOT ({check_dim_seller}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
    UNION ALL BY NAME
    SELECT 'fact_orders' AS model, * FROM (UNPIVOT ({check_fact_orders}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
    UNION ALL BY NAME
    SELECT 'fact_order_items' AS model, * FROM (UNPIVOT ({check_fact_order_items}) ON COLUMNS('^(distinct_|null_|orphan_)|^(composite_count|diff|dropped_customers|unexplained_unclassified)$') INTO NAME "check" VALUE observed)
), expectations AS (
    SELECT *, CASE
        WHEN "check" LIKE 'distinct\_%' ESCAPE '\' OR "check" = 'composite_count' THEN row_count
        WHEN "check" = 'dropped_customers' THEN (
            SELECT count(DISTINCT customer_unique_id) FROM stg_customers WHERE customer_unique_id NOT IN (
                SELECT customer_unique_id FROM stg_customers JOIN stg_orders USING (customer_id)))
        WHEN model = 'fact_orders' AND regexp_matches("check", '^null_(approved|carrier|customer)_(sk|ts|sk_date)$') AND "check" <> 'null_customer_sk'
            THEN (SELECT c.observed FROM checks c WHERE c.model = 'fact_orders' AND c."check" = CASE checks."check"
                WHEN 'null_approved_sk' THEN 'null_approved_ts' WHEN 'null_approved_ts' THEN 'null_approved_sk'
                WHEN 'null_carrier_sk' THEN 'null_carrier_ts' WHEN 'null_carrier_ts' THEN 'null_carrier_sk'
                WHEN 'null_customer_sk_date' THEN 'null_customer_ts' ELSE 'null_customer_sk_date' END)
        ELSE 0 END AS wanted
    FROM checks
)
SELECT model, "check", CAST(observed AS BIGINT) AS observed, CAST(wanted AS BIGINT) AS expected, observed = wanted AS passed
FROM expectations
