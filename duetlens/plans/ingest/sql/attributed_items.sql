-- uses: statistics_response_scan, strict_response_gate, explode_videos
SELECT *
FROM statistics_response_scan
JOIN (SELECT DISTINCT pairing_id, video_id, label_id, genre FROM explode_videos) USING (pairing_id, video_id)
WHERE run_id NOT IN (SELECT run_id FROM strict_response_gate)
