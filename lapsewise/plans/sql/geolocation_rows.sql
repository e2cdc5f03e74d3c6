SELECT * REPLACE (nan_to_null(geolocation_lat) AS geolocation_lat,
                  nan_to_null(geolocation_lng) AS geolocation_lng)
FROM raw_geolocation
