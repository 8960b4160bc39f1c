-- uses: explode_videos
SELECT *, count(*) OVER (PARTITION BY video_id) AS share_count, 1 / share_count AS weight
FROM (
    SELECT DISTINCT pairing_id, video_id FROM explode_videos WHERE pairing_id IS NOT NULL AND video_id IS NOT NULL
)
