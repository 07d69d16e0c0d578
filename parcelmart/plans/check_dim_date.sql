SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_sk) AS BIGINT) AS distinct_sk,
       min(date_value) AS first_date, max(date_value) AS last_date, CAST(sum(is_weekend) AS BIGINT) AS weekend_days
FROM dim_date
