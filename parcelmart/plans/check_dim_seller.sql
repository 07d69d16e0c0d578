SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT seller_sk) AS BIGINT) AS distinct_sk,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_natural_key,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_seller_id,
       CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS null_state,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_sellers) AS source_sellers,
       CAST(count(*) AS BIGINT) AS marts_sellers,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_sellers) - CAST(count(*) AS BIGINT) AS diff
FROM dim_seller
