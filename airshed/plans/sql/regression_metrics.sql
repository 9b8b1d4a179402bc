-- uses: clean_readings, daily_means, param_weather, training_table, split_rows, guarded_tests
SELECT target, count(*) AS n, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse,
       avg(abs(p - y)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((p - y) * (p - y)) / (count(*) * var_pop(y)) END AS r2
FROM (
    
    SELECT 'pm10' AS target, pm10 AS y, pred_pm10 AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'pm2_5' AS target, pm2_5 AS y, pred_pm2_5 AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'temp_avg' AS target, temp_avg AS y, pred_temp_avg AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'temp_min' AS target, temp_min AS y, pred_temp_min AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'temp_max' AS target, temp_max AS y, pred_temp_max AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'humidity' AS target, humidity AS y, pred_humidity AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'rainfall' AS target, rainfall AS y, pred_rainfall AS p FROM guarded_tests
    UNION ALL
    
    SELECT 'wind_speed' AS target, wind_speed AS y, pred_wind_speed AS p FROM guarded_tests
    
    
) WHERE y IS NOT NULL AND p IS NOT NULL
GROUP BY target
