SELECT *, min(snapshot_date) OVER video AS first_date, count(*) OVER video AS rows_seen
FROM bronze_engagement
WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND video_id IS NOT NULL
WINDOW video AS (PARTITION BY pairing_id, video_id)
QUALIFY row_number() OVER (
    video
    ORDER BY snapshot_date DESC, ingested_at DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST,
        view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
) = 1
