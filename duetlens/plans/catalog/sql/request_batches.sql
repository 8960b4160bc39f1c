-- uses: explode_videos
SELECT catalog_position, pairing_id, batch_no, count(*)::INTEGER AS id_count,
    string_agg(video_id, ',' ORDER BY video_position) AS id_list
FROM (
    SELECT *,
        ((row_number() OVER (PARTITION BY catalog_position ORDER BY video_position) - 1) // 50)::INTEGER AS batch_no
    FROM explode_videos
    WHERE video_id IS NOT NULL
)
GROUP BY ALL
