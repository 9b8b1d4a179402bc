-- uses: clean_readings, daily_means
SELECT station_id,
       CASE WHEN pm2_5 > 0 AND pm2_5 <= 30 THEN 'Good' WHEN pm2_5 > 30 AND pm2_5 <= 60 THEN 'Satisfactory'
            WHEN pm2_5 > 60 AND pm2_5 <= 90 THEN 'Moderate' WHEN pm2_5 > 90 AND pm2_5 <= 120 THEN 'Poor'
            WHEN pm2_5 > 120 AND pm2_5 <= 500 THEN 'Very Poor' ELSE 'none' END AS class,
       count(*) AS days
FROM daily_means GROUP BY ALL
