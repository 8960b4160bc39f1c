-- uses: video_daily_gains, current_pairings
WITH registered AS (
    SELECT *, timezone('Asia/Bangkok', published_at)::DATE AS release_date
    FROM video_publications
    WHERE video_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY video_id)
), videos AS (
    SELECT *
    FROM registered
    FULL JOIN (SELECT video_id, min(snapshot_date) AS first_date FROM video_daily_gains GROUP BY ALL) USING (video_id)
)
SELECT videos.video_id, videos.pairing_id, entry.label_id, entry.genre, content_type, published_at, release_date,
    first_date, (first_date - release_date)::INTEGER AS tracking_delay_days, later.view_count AS first_week_views
FROM videos
LEFT JOIN current_pairings AS entry ON entry.pairing_id = videos.pairing_id
LEFT JOIN video_daily_gains AS later ON later.video_id = videos.video_id AND later.snapshot_date = release_date + 7
