-- uses: param_weather
SELECT station_id, max(humidity) AS max_humidity, coalesce(max(humidity) < 1.0, false) AS suspect
FROM param_weather GROUP BY station_id
