SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng, CAST(count(*) AS BIGINT) AS points
FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, CAST(geolocation_lat AS DOUBLE) AS lat,
                      CAST(geolocation_lng AS DOUBLE) AS lng FROM geolocation) points
GROUP BY zip_code_prefix
