-- uses: clean_readings, daily_means
SELECT * FROM daily_means
