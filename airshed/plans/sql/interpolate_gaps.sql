-- uses: clean_readings, daily_means, dense_means
WITH k AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS pos FROM dense_means
), w AS (
    SELECT *,
        last_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS p10, last_value(pm10 IGNORE NULLS) OVER up AS v10,
        first_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER dn AS q10, first_value(pm10 IGNORE NULLS) OVER dn AS u10,
        last_value(CASE WHEN pm2_5 IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS p25, last_value(pm2_5 IGNORE NULLS) OVER up AS v25,
        first_value(CASE WHEN pm2_5 IS NOT NULL THEN pos END IGNORE NULLS) OVER dn AS q25, first_value(pm2_5 IGNORE NULLS) OVER dn AS u25
    FROM k
    WINDOW up AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           dn AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), lin AS (
    SELECT station_id, date,
        CASE WHEN pm10 IS NOT NULL THEN pm10 WHEN v10 IS NULL THEN NULL WHEN u10 IS NULL THEN v10
             ELSE v10 + (u10 - v10) * (pos - p10) / (q10 - p10) END AS pm10_lin,
        CASE WHEN pm2_5 IS NOT NULL THEN pm2_5 WHEN v25 IS NULL THEN NULL WHEN u25 IS NULL THEN v25
             ELSE v25 + (u25 - v25) * (pos - p25) / (q25 - p25) END AS pm2_5_lin
    FROM w
)
SELECT station_id, date, pm10_lin, pm2_5_lin,
    coalesce(pm10_lin, first_value(pm10_lin IGNORE NULLS) OVER dn2) AS pm10_filled,
    coalesce(pm2_5_lin, first_value(pm2_5_lin IGNORE NULLS) OVER dn2) AS pm2_5_filled
FROM lin
WINDOW dn2 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
