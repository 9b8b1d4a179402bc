SELECT station_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, lower(trim(status)) AS status,
       CASE WHEN regexp_matches(utc_offset, '^UTC[+-]\d{2}:\d{2}$')
            THEN (CASE WHEN substr(utc_offset, 4, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(utc_offset, 5, 2) AS INTEGER) * 60 + CAST(substr(utc_offset, 8, 2) AS INTEGER))
       END AS utc_offset_minutes,
       latitude, longitude, elevation_m, country_code, commissioned_on
FROM stations
