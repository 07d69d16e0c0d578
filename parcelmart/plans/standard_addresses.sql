WITH g AS (
    SELECT lpad(trim(geolocation_zip_code_prefix), 5, '0') AS zip, lower(trim(geolocation_city)) AS spelling,
           strip_accents(lower(trim(geolocation_city))) AS name, upper(trim(geolocation_state)) AS state
    FROM (SELECT DISTINCT * FROM geolocation)
), city AS (
    SELECT zip, name FROM g WHERE name <> '' GROUP BY zip, name
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, name) = 1
), area AS (
    SELECT zip, state FROM g WHERE state <> '' GROUP BY zip, state
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) = 1
), spelled AS (
    SELECT name, spelling FROM g WHERE name <> '' GROUP BY name, spelling
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, spelling) = 1
), people AS (
    SELECT 'customer' AS source, customer_id AS id, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state FROM customers
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
), own AS (
    SELECT source, id, lpad(trim(zip), 5, '0') AS zip, nullif(lower(trim(city)), '') AS city, nullif(upper(trim(state)), '') AS state FROM people
)
SELECT own.source, own.id, own.zip AS zip_code_prefix, coalesce(spelled.spelling, own.city) AS city,
       coalesce(area.state, own.state) AS state, coalesce(own.zip IN (SELECT zip FROM g), false) AS known_zip
FROM own LEFT JOIN city USING (zip) LEFT JOIN area USING (zip)
LEFT JOIN spelled ON spelled.name = coalesce(city.name, strip_accents(own.city))
