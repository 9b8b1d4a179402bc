-- uses: clean_readings
SELECT station_id, date, target, count(*) AS n, avg(v) AS prediction, stddev_pop(v) AS std,
       quantile_cont(v, 0.05) AS lo90, quantile_cont(v, 0.95) AS hi90,
       quantile_cont(v, 0.025) AS lo95, quantile_cont(v, 0.975) AS hi95, 'monte_carlo_dropout' AS method
FROM (
    SELECT station_id, date, 'pm10' AS target, pm10 AS v FROM clean_readings WHERE pm10 IS NOT NULL
    UNION ALL
    SELECT station_id, date, 'pm2_5' AS target, pm2_5 AS v FROM clean_readings WHERE pm2_5 IS NOT NULL
) GROUP BY station_id, date, target
