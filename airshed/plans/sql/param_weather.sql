-- Daily weather per station and day from usable parameter-map payloads;
-- the whole row of the latest fetch wins (ties to the larger payload_id).
SELECT station_id, date, temp_max, temp_min, temp_avg, humidity, wind_speed, wind_direction,
       pressure, rainfall, solar_radiation, cloud_cover, payload_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM (
        SELECT payload_id, station_id, fetched_at, strptime(day_key, '%Y%m%d')::DATE AS date,
            nullif(CAST(p -> 'T2M_MAX' ->> day_key AS DOUBLE), -999) AS temp_max,
            nullif(CAST(p -> 'T2M_MIN' ->> day_key AS DOUBLE), -999) AS temp_min,
            nullif(CAST(p -> 'T2M' ->> day_key AS DOUBLE), -999) AS temp_avg,
            nullif(CAST(p -> 'RH2M' ->> day_key AS DOUBLE), -999) AS humidity,
            nullif(CAST(p -> 'WS10M' ->> day_key AS DOUBLE), -999) AS wind_speed,
            nullif(CAST(p -> 'WD10M' ->> day_key AS DOUBLE), -999) AS wind_direction,
            nullif(CAST(p -> 'PS' ->> day_key AS DOUBLE), -999) * 10 AS pressure,
            nullif(CAST(CASE WHEN (p -> 'PRECTOTCORR') IS NOT NULL THEN p -> 'PRECTOTCORR' ->> day_key
                             ELSE p -> 'PRECTOT' ->> day_key END AS DOUBLE), -999) AS rainfall,
            nullif(CAST(p -> 'ALLSKY_SFC_SW_DWN' ->> day_key AS DOUBLE), -999) * 3.6 AS solar_radiation,
            nullif(CAST(p -> 'CLOUD_AMT' ->> day_key AS DOUBLE), -999) AS cloud_cover
        FROM (
            SELECT DISTINCT payload_id, station_id, fetched_at, p, unnest(json_keys(p, '$."' || name || '"')) AS day_key
            FROM (
                SELECT payload_id, station_id, fetched_at, p, unnest(json_keys(p)) AS name
                FROM (SELECT payload_id, station_id, fetched_at, json_extract(body, '$.properties.parameter') AS p
                      FROM param_payloads
                      WHERE http_status = 200 AND json_valid(body)
                        AND json_type(body, '$.properties.parameter') = 'OBJECT')
            )
        )
    )
) WHERE rn = 1
