-- uses: clean_readings
-- Each station's latest hour with a PM2.5 value: its mean over all sensors and the class of the rounded mean.
WITH hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour, count(pm2_5) AS n_values, avg(pm2_5) AS pm2_5
    FROM clean_readings WHERE pm2_5 IS NOT NULL GROUP BY ALL
), rounded AS (
    SELECT *, floor(pm2_5 * 100 + 0.5) / 100 AS r FROM hours
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY hour DESC) = 1
)
SELECT station_id, hour, n_values, pm2_5,
       CASE WHEN r <= 30 THEN 'Good' WHEN r <= 60 THEN 'Satisfactory' WHEN r <= 90 THEN 'Moderate'
            WHEN r <= 120 THEN 'Poor' ELSE 'Very Poor' END AS status,
       CASE WHEN r <= 30 THEN '#00e400' WHEN r <= 60 THEN '#ffff00' WHEN r <= 90 THEN '#ff7e00'
            WHEN r <= 120 THEN '#ff0000' ELSE '#99004c' END AS color
FROM rounded
