-- uses: bridge_pairing_video
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY pairing_id) AS videos FROM bridge_pairing_video WHERE video_id <> ''
)
SELECT a.pairing_id AS pairing_a, b.pairing_id AS pairing_b, count(*) AS shared_videos,
    a.videos AS videos_a, b.videos AS videos_b, count(*) / (a.videos + b.videos - count(*)) AS jaccard
FROM links AS a
JOIN links AS b ON a.video_id = b.video_id AND a.pairing_id < b.pairing_id
GROUP BY a.pairing_id, b.pairing_id, a.videos, b.videos
