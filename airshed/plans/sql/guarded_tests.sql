-- uses: clean_readings, daily_means, param_weather, training_table, split_rows
-- Previous-row stand-in predictions on test days, with the physical limits applied.
SELECT station_id, date, pm10, pm2_5, temp_avg, temp_min, temp_max, humidity, rainfall, wind_speed,
       g10 AS pred_pm10,
       CASE WHEN g25 IS NULL OR g10 IS NULL THEN g25
            WHEN least(g25, g10) < 0.25 * g10 THEN 0.25 * g10 ELSE least(g25, g10) END AS pred_pm2_5,
       prev_temp_avg AS pred_temp_avg, prev_temp_min AS pred_temp_min, prev_temp_max AS pred_temp_max,
       CASE WHEN prev_humidity < 0 THEN 0.0 ELSE prev_humidity END AS pred_humidity,
       CASE WHEN prev_rainfall < 0 THEN 0.0 ELSE prev_rainfall END AS pred_rainfall,
       CASE WHEN prev_wind_speed < 0 THEN 0.0 ELSE prev_wind_speed END AS pred_wind_speed
FROM (SELECT *, CASE WHEN prev_pm10 < 0 THEN 0.0 ELSE prev_pm10 END AS g10,
             CASE WHEN prev_pm2_5 < 0 THEN 0.0 ELSE prev_pm2_5 END AS g25
      FROM split_rows WHERE split = 'test')
