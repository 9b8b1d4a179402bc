-- uses: clean_readings
-- Means with the sum taken exactly in millionths.
SELECT station_id, date,
       CASE WHEN count(pm10) > 0 THEN CAST(sum(CAST(round(pm10 * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(pm10) END AS pm10,
       CASE WHEN count(pm2_5) > 0 THEN CAST(sum(CAST(round(pm2_5 * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(pm2_5) END AS pm2_5,
       CASE WHEN count(carbon_monoxide) > 0 THEN CAST(sum(CAST(round(carbon_monoxide * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(carbon_monoxide) END AS carbon_monoxide,
       CASE WHEN count(nitrogen_dioxide) > 0 THEN CAST(sum(CAST(round(nitrogen_dioxide * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(nitrogen_dioxide) END AS nitrogen_dioxide,
       CASE WHEN count(ozone) > 0 THEN CAST(sum(CAST(round(ozone * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(ozone) END AS ozone,
       CASE WHEN count(sulphur_dioxide) > 0 THEN CAST(sum(CAST(round(sulphur_dioxide * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 / count(sulphur_dioxide) END AS sulphur_dioxide
FROM clean_readings GROUP BY station_id, date
