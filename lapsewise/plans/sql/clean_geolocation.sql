-- uses: geolocation_rows
SELECT * REPLACE (title_case(geolocation_city) AS geolocation_city,
                  upper(geolocation_state) AS geolocation_state)
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM geolocation_rows)
