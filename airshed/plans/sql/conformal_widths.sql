-- uses: clean_readings, daily_means, param_weather, training_table, split_rows
SELECT target, quantile_cont(score, 0.9) AS width, count(*) AS n
FROM (
    SELECT 'pm10' AS target, abs(pm10 - prev_pm10) AS score FROM split_rows WHERE calib
    UNION ALL
    SELECT 'pm2_5' AS target, abs(pm2_5 - prev_pm2_5) AS score FROM split_rows WHERE calib
) WHERE score IS NOT NULL
GROUP BY target
