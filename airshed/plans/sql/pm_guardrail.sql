-- uses: clean_readings, daily_means
SELECT station_id, date, pm10,
       CASE WHEN a IS NULL OR pm10 IS NULL THEN a
            WHEN least(a, pm10) < 0.25 * pm10 THEN 0.25 * pm10 ELSE least(a, pm10) END AS pm2_5,
       (CASE WHEN a IS NULL OR pm10 IS NULL THEN a
             WHEN least(a, pm10) < 0.25 * pm10 THEN 0.25 * pm10 ELSE least(a, pm10) END) IS DISTINCT FROM a AS changed
FROM (SELECT station_id, date, CASE WHEN pm10 < 0 THEN 0.0 ELSE pm10 END AS pm10,
             CASE WHEN pm2_5 < 0 THEN 0.0 ELSE pm2_5 END AS a FROM daily_means)
