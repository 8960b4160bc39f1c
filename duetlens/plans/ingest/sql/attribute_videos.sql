-- uses: statistics_response_scan, strict_response_gate, explode_videos
SELECT snapshot_date, listing.pairing_id, label_id, genre, video_id, view_count, like_count, comment_count,
    fetched_at AS ingested_at
FROM (
    SELECT *
    FROM statistics_response_scan
    WHERE run_id NOT IN (SELECT run_id FROM strict_response_gate)
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, video_id
        ORDER BY fetched_at DESC, view_count DESC, like_count DESC, comment_count DESC
    ) = 1
)
JOIN (
    SELECT DISTINCT pairing_id, video_id, label_id, genre FROM explode_videos WHERE pairing_id IS NOT NULL
) AS listing USING (video_id)
