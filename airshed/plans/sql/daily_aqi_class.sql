-- uses: clean_readings, daily_means, dense_means, aqi_classes
SELECT * FROM aqi_classes
