SELECT lower(seller_city) AS city_lower, CAST(count(DISTINCT seller_city) AS BIGINT) AS casing_variants,
       string_agg(DISTINCT seller_city, ' | ' ORDER BY seller_city) AS variants
FROM sellers WHERE seller_city IS NOT NULL
GROUP BY lower(seller_city) HAVING count(DISTINCT seller_city) > 1
ORDER BY city_lower
