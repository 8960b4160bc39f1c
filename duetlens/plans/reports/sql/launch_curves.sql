-- uses: launch_days
SELECT label_id, age_days, count(*) AS video_count, avg(view_count) AS mean_views,
    quantile_cont(view_count, 0.25) AS p25_views, quantile_cont(view_count, 0.5) AS median_views,
    quantile_cont(view_count, 0.75) AS p75_views
FROM launch_days
WHERE genre = 'GL' AND label_id IS NOT NULL AND age_days <= 28 AND view_count IS NOT NULL
GROUP BY ALL
