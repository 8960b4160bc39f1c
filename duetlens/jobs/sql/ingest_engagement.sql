-- uses: attributed_items
SELECT snapshot_date, pairing_id, label_id, genre, video_id, view_count, like_count, comment_count,
    fetched_at AS ingested_at
FROM attributed_items
