-- uses: clean_readings, daily_means, dense_means
SELECT * FROM dense_means
