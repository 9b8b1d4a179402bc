-- uses: clean_readings, daily_means, param_weather, training_table
SELECT * FROM training_table
