SELECT target, model, mse, rmse, mae, CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2, n_test, run_id,
       logged_at AS last_updated
FROM (
    SELECT *, row_number() OVER (PARTITION BY target, model ORDER BY logged_at DESC, log_id DESC) AS rn
    FROM (SELECT DISTINCT * EXCLUDE (target), lower(trim(target)) AS target FROM metric_log)
) WHERE rn = 1
