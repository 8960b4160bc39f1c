-- uses: latest_snapshot
SELECT *,
    (snapshot_date - lag(snapshot_date) OVER history)::INTEGER AS gap_days,
    (total_views - lag(total_views) OVER history) / gap_days AS view_gain,
    (total_comments - lag(total_comments) OVER history) / gap_days AS comment_gain
FROM (
    SELECT snapshot_date, pairing_id, max(label_id) AS label_id, max(genre) AS genre,
        sum(view_count)::BIGINT AS total_views,
        sum(like_count)::BIGINT AS total_likes,
        sum(comment_count)::BIGINT AS total_comments
    FROM latest_snapshot
    WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL
    GROUP BY snapshot_date, pairing_id
)
WINDOW history AS (PARTITION BY pairing_id ORDER BY snapshot_date)
