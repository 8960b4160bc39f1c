-- uses: video_daily_gains, current_labels
WITH changes AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, genre, label_id, video_id,
        round(view_gain * gap_days)::BIGINT AS views
    FROM video_daily_gains
    SEMI JOIN current_labels USING (label_id)
    WHERE genre IS NOT NULL AND view_gain IS NOT NULL
)
SELECT month_start, genre, label_id, count(DISTINCT video_id) AS video_count,
    coalesce(sum(views), 0)::BIGINT AS views_gained,
    (sum(views_gained) OVER (PARTITION BY month_start, genre))::BIGINT AS genre_views_gained,
    CASE WHEN genre_views_gained > 0 THEN views_gained / genre_views_gained END AS market_share,
    video_count = 0 AS is_whitespace
FROM (
    SELECT *, unnest((SELECT list(label_id) FROM current_labels)) AS label_id
    FROM (SELECT DISTINCT month_start, genre FROM changes)
)
LEFT JOIN changes USING (month_start, genre, label_id)
GROUP BY month_start, genre, label_id
