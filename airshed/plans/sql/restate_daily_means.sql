-- Daily means as published (readings received before 00:00 on the third day after the date) and as they are now,
-- for station-days whose clean readings differ.
WITH usable AS (
    SELECT DISTINCT r.* FROM air_readings r SEMI JOIN stations s ON r.station_id = s.station_id WHERE time IS NOT NULL
), states AS (
    SELECT true AS is_now, * FROM usable
    UNION ALL
    SELECT false, * FROM usable WHERE (received_at AT TIME ZONE 'UTC') < CAST(time AS DATE) + INTERVAL 3 DAY
), clean AS (
    SELECT *, CAST(time AS DATE) AS date FROM states
    QUALIFY row_number() OVER (PARTITION BY is_now, sensor_id, time ORDER BY received_at DESC, reading_id DESC) = 1
), ids AS (
    SELECT station_id, date, reading_id, bool_or(is_now) AS now, bool_or(NOT is_now) AS earlier FROM clean GROUP BY ALL
), changed AS (
    SELECT station_id, date, count(*) FILTER (NOT earlier) AS n_added, count(*) FILTER (NOT now) AS n_removed
    FROM ids GROUP BY ALL HAVING n_added + n_removed > 0
), long AS (
    UNPIVOT (SELECT is_now, station_id, date, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide
             FROM clean)
    ON pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide INTO NAME pollutant VALUE v
), means AS (
    SELECT station_id, date, pollutant, avg(v) FILTER (NOT is_now) AS published, avg(v) FILTER (is_now) AS corrected
    FROM long WHERE v <> -999 AND NOT isnan(v) GROUP BY ALL
)
SELECT c.station_id, c.date, p.pollutant, published, corrected, n_added, n_removed
FROM changed c CROSS JOIN (SELECT unnest(['pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'ozone', 'sulphur_dioxide'])
                           AS pollutant) p
LEFT JOIN means m ON m.station_id = c.station_id AND m.date = c.date AND m.pollutant = p.pollutant
