-- uses: clean_readings, daily_means, param_weather, training_table
SELECT station_id, date, year, month, day, day_of_week,
       CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, season,
       CASE WHEN month IN (10, 11, 12, 1, 2) THEN 60.0 ELSE 0.0 END AS bias
FROM training_table
