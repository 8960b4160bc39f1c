-- uses: strict_response_gate, attributed_items, bridge_pairing_video
SELECT pairing_id, video_id, count(DISTINCT run_id) AS runs_asked,
    count(*) FILTER (fetched_at IS NULL) AS runs_missing, max(fetched_at) AS last_returned_at
FROM bridge_pairing_video
JOIN (
    SELECT DISTINCT pairing_id, run_id
    FROM statistics_responses
    WHERE run_id NOT IN (SELECT run_id FROM strict_response_gate)
) USING (pairing_id)
LEFT JOIN attributed_items USING (pairing_id, video_id, run_id)
GROUP BY pairing_id, video_id
HAVING runs_missing > 0
