-- uses: lead_lag_by_label
SELECT label_id, lag_days AS best_lag_days, pairs, correlation,
    max(correlation) FILTER (lag_days = 0) OVER (PARTITION BY label_id) AS same_day_correlation
FROM lead_lag_by_label
WHERE lag_days >= 0 AND pairs >= 3 AND correlation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY round(correlation, 6) DESC, lag_days) = 1
