SELECT min(price) AS min_price, max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price,
       min(freight_value) AS min_freight, max(freight_value) AS max_freight,
       CAST(avg(freight_value) AS DOUBLE) AS avg_freight
FROM fact_order_items
