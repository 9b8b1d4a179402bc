-- uses: clean_readings, daily_means, dense_means
-- PM2.5 filled linearly by date, rounded half up, then classed.
SELECT station_id, date, v AS pm2_5,
       CASE WHEN v IS NULL THEN NULL WHEN v <= 30 THEN 'Good' WHEN v <= 60 THEN 'Satisfactory'
            WHEN v <= 90 THEN 'Moderate' WHEN v <= 120 THEN 'Poor' ELSE 'Very Poor' END AS status,
       CASE WHEN v IS NULL THEN NULL WHEN v <= 30 THEN '#00e400' WHEN v <= 60 THEN '#ffff00'
            WHEN v <= 90 THEN '#ff7e00' WHEN v <= 120 THEN '#ff0000' ELSE '#99004c' END AS color,
       filled
FROM (
    SELECT station_id, date, filled, floor(x * 100 + 0.5) / 100 AS v FROM (
        SELECT station_id, date, pm2_5 IS NULL AS filled,
               CASE WHEN pm2_5 IS NOT NULL THEN pm2_5 WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
                    ELSE pv + (nv - pv) * (date - pd) / (nd - pd) END AS x
        FROM (
            SELECT *,
                last_value(CASE WHEN pm2_5 IS NOT NULL THEN date END IGNORE NULLS) OVER w_up AS pd,
                last_value(pm2_5 IGNORE NULLS) OVER w_up AS pv,
                first_value(CASE WHEN pm2_5 IS NOT NULL THEN date END IGNORE NULLS) OVER w_down AS nd,
                first_value(pm2_5 IGNORE NULLS) OVER w_down AS nv
            FROM dense_means
            WINDOW w_up AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   w_down AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        )
    )
)
