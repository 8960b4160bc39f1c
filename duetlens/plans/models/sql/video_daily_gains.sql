-- uses: latest_snapshot
SELECT snapshot_date, video_id, label_id, genre, view_count, like_count, comment_count,
    (snapshot_date - min(snapshot_date) OVER history)::INTEGER AS age_days,
    (snapshot_date - lag(snapshot_date) OVER history)::INTEGER AS gap_days,
    (view_count - lag(view_count) OVER history) / gap_days AS view_gain,
    (comment_count - lag(comment_count) OVER history) / gap_days AS comment_gain
FROM (
    SELECT *
    FROM latest_snapshot
    WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, video_id ORDER BY ingested_at DESC NULLS LAST, pairing_id DESC NULLS LAST
    ) = 1
)
WINDOW history AS (PARTITION BY video_id ORDER BY snapshot_date)
