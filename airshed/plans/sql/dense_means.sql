-- uses: clean_readings, daily_means
SELECT g.station_id, g.date, m.pm10, m.pm2_5, m.carbon_monoxide, m.nitrogen_dioxide, m.ozone,
       m.sulphur_dioxide, m.station_id IS NULL AS inserted
FROM (SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM daily_means GROUP BY station_id) g
LEFT JOIN daily_means m ON g.station_id = m.station_id AND g.date = m.date
