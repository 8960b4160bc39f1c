-- uses: decoded_responses
SELECT run_id, snapshot_date, pairing_id, batch_no, item ->> 'id' AS video_id,
    coalesce((item ->> '$.statistics.viewCount')::BIGINT, 0) AS view_count,
    coalesce((item ->> '$.statistics.likeCount')::BIGINT, 0) AS like_count,
    coalesce((item ->> '$.statistics.commentCount')::BIGINT, 0) AS comment_count,
    fetched_at
FROM (SELECT *, unnest(items) AS item FROM decoded_responses WHERE fault IS NULL)
