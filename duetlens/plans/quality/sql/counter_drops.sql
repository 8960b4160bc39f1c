-- uses: latest_snapshot
WITH readings AS (
    SELECT snapshot_date, pairing_id, video_id, counter_name, counter_value,
        lag(snapshot_date) OVER history AS previous_date, lag(counter_value) OVER history AS previous_value
    FROM latest_snapshot UNPIVOT (counter_value FOR counter_name IN (view_count, like_count, comment_count))
    WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND video_id IS NOT NULL
    WINDOW history AS (PARTITION BY pairing_id, video_id, counter_name ORDER BY snapshot_date)
)
SELECT *, counter_value = 0 AS to_zero,
    (
        SELECT min(later.snapshot_date)
        FROM readings AS later
        WHERE later.pairing_id = fall.pairing_id AND later.video_id = fall.video_id
            AND later.counter_name = fall.counter_name AND later.snapshot_date > fall.snapshot_date
            AND later.counter_value >= fall.previous_value
    ) AS recovered_on
FROM readings AS fall
WHERE counter_value < previous_value
