-- uses: dim_video
WITH videos AS (
    SELECT * FROM dim_video WHERE genre = 'GL' AND label_id IS NOT NULL AND release_date IS NOT NULL
), matches AS (
    SELECT music.label_id, (music.release_date - trailer.release_date)::DOUBLE AS gap,
        CASE WHEN music.first_week_views > 0 AND trailer.first_week_views > 0
            THEN music.first_week_views / trailer.first_week_views END AS ratio
    FROM videos AS music
    LEFT JOIN (SELECT * FROM videos WHERE content_type = 'trailer') AS trailer
        ON trailer.pairing_id = music.pairing_id AND trailer.release_date <= music.release_date
    WHERE music.content_type = 'music'
    QUALIFY row_number() OVER (
        PARTITION BY music.video_id ORDER BY trailer.release_date DESC, trailer.video_id DESC
    ) = 1
)
SELECT label_id, count(*) AS music_videos, count(gap) AS matched_videos, median(gap) AS median_gap_days,
    count(ratio) AS measured_videos, median(ratio) AS median_view_ratio
FROM matches
GROUP BY label_id
