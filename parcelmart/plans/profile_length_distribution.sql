SELECT CAST(length(seller_zip_code_prefix) AS INTEGER) AS zip_length, CAST(count(*) AS BIGINT) AS row_count
FROM sellers GROUP BY 1 ORDER BY 1 NULLS FIRST
