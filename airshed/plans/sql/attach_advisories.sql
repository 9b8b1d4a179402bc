-- uses: clean_readings, daily_means, dense_means, aqi_classes
SELECT c.station_id, c.date, c.status, a.title, a.summary, a.do_list, a.avoid_list, a.icon
FROM aqi_classes c
JOIN aqi_advice a ON a.class_name = coalesce(
    (SELECT class_name FROM aqi_advice WHERE class_name = c.status),
    (SELECT class_name FROM aqi_advice ORDER BY class_rank DESC LIMIT 1))
