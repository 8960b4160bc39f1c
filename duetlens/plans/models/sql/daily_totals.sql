-- uses: latest_snapshot
SELECT snapshot_date, pairing_id, label_id, genre,
    sum(view_count)::BIGINT AS total_views,
    sum(like_count)::BIGINT AS total_likes,
    sum(comment_count)::BIGINT AS total_comments
FROM latest_snapshot
GROUP BY ALL
