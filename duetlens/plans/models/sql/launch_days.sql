-- uses: video_daily_gains
SELECT later.* REPLACE (debut.label_id AS label_id, debut.genre AS genre), debut.snapshot_date AS first_date
FROM video_daily_gains AS debut
JOIN video_daily_gains AS later ON later.video_id = debut.video_id
WHERE debut.age_days = 0 AND debut.snapshot_date >= (SELECT min(snapshot_date) + 7 FROM video_daily_gains)
