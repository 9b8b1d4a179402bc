-- One landed reading per sensor and hour: registered station, known time,
-- latest received_at (ties to the larger reading_id); -999 and NaN as NULL.
SELECT sensor_id, time, reading_id, station_id, lower(trim(source)) AS source,
       CAST(time AS DATE) AS date,
       CASE WHEN pm10 = -999 OR isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
       CASE WHEN pm2_5 = -999 OR isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
       CASE WHEN carbon_monoxide = -999 OR isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide,
       CASE WHEN nitrogen_dioxide = -999 OR isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide,
       CASE WHEN ozone = -999 OR isnan(ozone) THEN NULL ELSE ozone END AS ozone,
       CASE WHEN sulphur_dioxide = -999 OR isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide,
       received_at
FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.sensor_id, r.time
                                   ORDER BY r.received_at DESC, r.reading_id DESC) AS rn
    FROM air_readings r JOIN stations s ON r.station_id = s.station_id
    WHERE r.time IS NOT NULL
) WHERE rn = 1
