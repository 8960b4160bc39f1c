-- uses: launch_days
SELECT video_id, label_id, count(*) AS point_count,
    exp(regr_intercept(ln(view_gain), ln(age_days))) AS first_day_gain,
    CASE WHEN min(view_gain) < max(view_gain) THEN -regr_slope(ln(view_gain), ln(age_days)) ELSE 0 END
        AS decay_exponent,
    CASE WHEN min(view_gain) < max(view_gain) THEN regr_r2(ln(view_gain), ln(age_days)) END AS r2
FROM launch_days
WHERE gap_days = 1 AND view_gain > 0
GROUP BY ALL
HAVING count(*) >= 5
