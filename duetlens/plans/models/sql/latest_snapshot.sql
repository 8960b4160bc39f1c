SELECT *
FROM bronze_engagement
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, video_id, pairing_id
    ORDER BY ingested_at DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST,
        view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
) = 1
