SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT customer_sk) AS BIGINT) AS distinct_sk,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS distinct_natural_key,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_unique_id,
       CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_state,
       (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM stg_customers) AS source_customers,
       CAST(count(*) AS BIGINT) AS marts_customers,
       (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM stg_customers) - CAST(count(*) AS BIGINT)
           AS dropped_customers
FROM dim_customer
