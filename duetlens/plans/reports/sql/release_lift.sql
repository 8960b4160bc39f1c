-- uses: view_snapshots
SELECT releases.pairing_id, release_date, new_videos, count(*) AS older_videos,
    sum(today.view_count - earlier.view_count)::BIGINT AS views_before,
    sum(later.view_count - today.view_count)::BIGINT AS views_after,
    CASE WHEN views_before > 0 THEN views_after / views_before END AS lift
FROM (
    SELECT pairing_id, release_date, count(*) AS new_videos
    FROM (SELECT pairing_id, min(snapshot_date) AS release_date FROM view_snapshots GROUP BY pairing_id, video_id)
    GROUP BY ALL
) AS releases
JOIN view_snapshots AS today ON today.pairing_id = releases.pairing_id AND today.snapshot_date = release_date
JOIN view_snapshots AS earlier
    ON earlier.pairing_id = today.pairing_id AND earlier.video_id = today.video_id
    AND earlier.snapshot_date = release_date - 7
JOIN view_snapshots AS later
    ON later.pairing_id = today.pairing_id AND later.video_id = today.video_id
    AND later.snapshot_date = release_date + 7
GROUP BY releases.pairing_id, release_date, new_videos
