WITH staged AS (
    SELECT p.product_category_name,
           EXISTS (SELECT 1 FROM stg_product_category_translation t
                   WHERE strip_accents(lower(t.product_category_name)) = strip_accents(lower(p.product_category_name)))
               AS translated
    FROM stg_products p
), s AS (
    SELECT CAST(count(*) AS BIGINT) AS source_products,
           CAST(count(*) FILTER (WHERE product_category_name = 'unclassified') AS BIGINT) AS staging_unclassified,
           CAST(count(*) FILTER (WHERE product_category_name <> 'unclassified' AND NOT translated) AS BIGINT)
               AS missing_translations
    FROM staged
), d AS (
    SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT product_sk) AS BIGINT) AS distinct_sk,
           CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_natural_key,
           CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_category,
           CAST(count(*) FILTER (WHERE product_category = 'unclassified') AS BIGINT) AS marts_unclassified
    FROM dim_product
)
SELECT row_count, distinct_sk, distinct_natural_key, null_category, marts_unclassified AS unclassified_count,
       source_products, row_count AS marts_products, source_products - row_count AS diff,
       staging_unclassified, missing_translations, marts_unclassified,
       marts_unclassified - staging_unclassified - missing_translations AS unexplained_unclassified
FROM d CROSS JOIN s
