-- uses: video_daily_gains
WITH
logs AS (
    SELECT *,
        CASE WHEN comment_gain >= 0 AND comment_gain < comment_count THEN ln(1 + comment_gain) END AS comments,
        CASE WHEN view_gain >= 0 AND view_gain < view_count THEN ln(1 + view_gain) END AS views
    FROM video_daily_gains
    WHERE gap_days = 1
),
surprises AS (
    SELECT *, comments - avg(comments) OVER earlier AS x, views - avg(views) OVER earlier AS y
    FROM logs
    WINDOW earlier AS (
        PARTITION BY video_id ORDER BY snapshot_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
),
correlations AS (
    SELECT early.label_id, (late.snapshot_date - early.snapshot_date)::INTEGER AS lag_days, count(*) AS pairs,
        corr(early.x, late.y) AS correlation
    FROM surprises AS early
    JOIN surprises AS late
        ON late.video_id = early.video_id AND late.snapshot_date - early.snapshot_date BETWEEN 0 AND 7
    WHERE early.genre = 'GL' AND early.label_id IS NOT NULL AND early.x IS NOT NULL AND late.y IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(early.x) < max(early.x) AND min(late.y) < max(late.y)
)
SELECT label_id, lag_days AS best_lag_days, pairs, correlation,
    max(correlation) FILTER (lag_days = 0) OVER (PARTITION BY label_id) AS same_day_correlation
FROM correlations
QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY round(correlation, 6) DESC, lag_days) = 1
