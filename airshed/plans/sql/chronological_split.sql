-- uses: clean_readings, daily_means, param_weather, training_table, split_rows
SELECT station_id, date, split, calib FROM split_rows WHERE k >= 1
