-- uses: latest_snapshot
SELECT snapshot_date, label_id, count(DISTINCT pairing_id) AS pairing_count,
    count(DISTINCT video_id) AS video_count,
    coalesce(sum(view_count) FILTER (place = 1), 0)::BIGINT AS total_views,
    coalesce(sum(like_count) FILTER (place = 1), 0)::BIGINT AS total_likes,
    coalesce(sum(comment_count) FILTER (place = 1), 0)::BIGINT AS total_comments,
    (total_likes + total_comments) / nullif(total_views, 0) AS engagement_rate
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY snapshot_date, label_id, video_id
            ORDER BY ingested_at DESC NULLS LAST, pairing_id DESC NULLS LAST
        ) AS place
    FROM latest_snapshot
    WHERE genre = 'GL' AND snapshot_date IS NOT NULL AND label_id IS NOT NULL AND video_id IS NOT NULL
)
GROUP BY snapshot_date, label_id
