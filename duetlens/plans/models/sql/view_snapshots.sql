-- uses: latest_snapshot
SELECT snapshot_date, pairing_id, video_id, view_count
FROM latest_snapshot
WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND video_id IS NOT NULL AND view_count IS NOT NULL
