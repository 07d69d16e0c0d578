-- Seller states grouped ignoring case and accents, labelled by their smallest spelling.
SELECT min(seller_state) AS seller_state, CAST(count(*) AS BIGINT) AS seller_count
FROM sellers GROUP BY strip_accents(lower(seller_state))
ORDER BY seller_count DESC, seller_state NULLS FIRST
