-- uses: clean_readings, daily_means, param_weather
-- Air days with any pollutant, filled linearly by row position, joined with daily weather.
WITH air AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS pos
    FROM daily_means
    WHERE NOT (pm10 IS NULL AND pm2_5 IS NULL AND carbon_monoxide IS NULL AND nitrogen_dioxide IS NULL
               AND ozone IS NULL AND sulphur_dioxide IS NULL)
), lin AS (
    SELECT station_id, date,
    
        CASE WHEN pm10 IS NOT NULL THEN pm10
             WHEN last_value(pm10 IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(pm10 IGNORE NULLS) OVER dn IS NULL THEN last_value(pm10 IGNORE NULLS) OVER up
             ELSE last_value(pm10 IGNORE NULLS) OVER up
                  + (first_value(pm10 IGNORE NULLS) OVER dn - last_value(pm10 IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS pm10,
    
        CASE WHEN pm2_5 IS NOT NULL THEN pm2_5
             WHEN last_value(pm2_5 IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(pm2_5 IGNORE NULLS) OVER dn IS NULL THEN last_value(pm2_5 IGNORE NULLS) OVER up
             ELSE last_value(pm2_5 IGNORE NULLS) OVER up
                  + (first_value(pm2_5 IGNORE NULLS) OVER dn - last_value(pm2_5 IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN pm2_5 IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN pm2_5 IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN pm2_5 IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS pm2_5,
    
        CASE WHEN carbon_monoxide IS NOT NULL THEN carbon_monoxide
             WHEN last_value(carbon_monoxide IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(carbon_monoxide IGNORE NULLS) OVER dn IS NULL THEN last_value(carbon_monoxide IGNORE NULLS) OVER up
             ELSE last_value(carbon_monoxide IGNORE NULLS) OVER up
                  + (first_value(carbon_monoxide IGNORE NULLS) OVER dn - last_value(carbon_monoxide IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN carbon_monoxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN carbon_monoxide IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN carbon_monoxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS carbon_monoxide,
    
        CASE WHEN nitrogen_dioxide IS NOT NULL THEN nitrogen_dioxide
             WHEN last_value(nitrogen_dioxide IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(nitrogen_dioxide IGNORE NULLS) OVER dn IS NULL THEN last_value(nitrogen_dioxide IGNORE NULLS) OVER up
             ELSE last_value(nitrogen_dioxide IGNORE NULLS) OVER up
                  + (first_value(nitrogen_dioxide IGNORE NULLS) OVER dn - last_value(nitrogen_dioxide IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN nitrogen_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN nitrogen_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN nitrogen_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS nitrogen_dioxide,
    
        CASE WHEN ozone IS NOT NULL THEN ozone
             WHEN last_value(ozone IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(ozone IGNORE NULLS) OVER dn IS NULL THEN last_value(ozone IGNORE NULLS) OVER up
             ELSE last_value(ozone IGNORE NULLS) OVER up
                  + (first_value(ozone IGNORE NULLS) OVER dn - last_value(ozone IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN ozone IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN ozone IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN ozone IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS ozone,
    
        CASE WHEN sulphur_dioxide IS NOT NULL THEN sulphur_dioxide
             WHEN last_value(sulphur_dioxide IGNORE NULLS) OVER up IS NULL THEN NULL
             WHEN first_value(sulphur_dioxide IGNORE NULLS) OVER dn IS NULL THEN last_value(sulphur_dioxide IGNORE NULLS) OVER up
             ELSE last_value(sulphur_dioxide IGNORE NULLS) OVER up
                  + (first_value(sulphur_dioxide IGNORE NULLS) OVER dn - last_value(sulphur_dioxide IGNORE NULLS) OVER up)
                  * (pos - last_value(CASE WHEN sulphur_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
                  / (first_value(CASE WHEN sulphur_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER dn
                     - last_value(CASE WHEN sulphur_dioxide IS NOT NULL THEN pos END IGNORE NULLS) OVER up)
        END AS sulphur_dioxide
    FROM air
    WINDOW up AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           dn AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT l.station_id, l.date, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide,
       temp_max, temp_min, temp_avg, humidity, wind_speed, wind_direction, pressure, rainfall,
       solar_radiation, cloud_cover,
       CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month,
       CAST(day(l.date) AS INTEGER) AS day, CAST(isodow(l.date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN month(l.date) IN (1, 2) THEN 0 WHEN month(l.date) IN (3, 4, 5) THEN 1
                 WHEN month(l.date) IN (6, 7, 8, 9) THEN 2 ELSE 3 END AS INTEGER) AS season,
       CAST(row_number() OVER (PARTITION BY l.station_id ORDER BY l.date) AS BIGINT) AS id
FROM lin l JOIN param_weather w ON l.station_id = w.station_id AND l.date = w.date
