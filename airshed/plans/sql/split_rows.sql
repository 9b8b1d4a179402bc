-- uses: clean_readings, daily_means, param_weather, training_table
-- Window index k = id - 14; the first floor(0.8 n) windows train, the tail of those calibrates.
SELECT t.*, id - 14 AS k, nw, (4 * nw) // 5 AS n_train, (4 * ((4 * nw) // 5)) // 5 AS n_fit,
       CASE WHEN id - 14 >= 1 THEN CASE WHEN id - 14 <= (4 * nw) // 5 THEN 'train' ELSE 'test' END END AS split,
       CASE WHEN id - 14 >= 1 THEN id - 14 > (4 * ((4 * nw) // 5)) // 5 AND id - 14 <= (4 * nw) // 5 END AS calib,
       lag(pm10) OVER w AS prev_pm10, lag(pm2_5) OVER w AS prev_pm2_5, lag(temp_avg) OVER w AS prev_temp_avg,
       lag(temp_min) OVER w AS prev_temp_min, lag(temp_max) OVER w AS prev_temp_max,
       lag(humidity) OVER w AS prev_humidity, lag(rainfall) OVER w AS prev_rainfall,
       lag(wind_speed) OVER w AS prev_wind_speed
FROM (SELECT *, greatest(count(*) OVER (PARTITION BY station_id) - 14, 0) AS nw FROM training_table) t
WINDOW w AS (PARTITION BY station_id ORDER BY date)
