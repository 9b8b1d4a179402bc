-- uses: clean_readings, sample_summary
SELECT station_id, date, target, prediction + b AS prediction, std, lo90 + b AS lo90, hi90 + b AS hi90,
       lo95 + b AS lo95, hi95 + b AS hi95, b AS bias
FROM (SELECT *, CASE WHEN month(date) IN (10, 11, 12, 1, 2) THEN 60.0 ELSE 0.0 END AS b FROM sample_summary)
