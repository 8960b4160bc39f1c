-- uses: bridge_pairing_video, current_pairings
WITH RECURSIVE
links AS (SELECT pairing_id, video_id FROM bridge_pairing_video WHERE video_id <> ''),
reachable (origin, pairing_id) AS (
    SELECT pairing_id, pairing_id FROM current_pairings
    UNION
    SELECT origin, there.pairing_id
    FROM reachable
    JOIN links AS here USING (pairing_id)
    JOIN links AS there ON there.video_id = here.video_id AND there.pairing_id > origin
),
members AS (SELECT pairing_id, min(origin) AS group_id FROM reachable GROUP BY pairing_id)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT pairing_id) AS group_pairings, count(DISTINCT video_id) AS group_videos
    FROM members LEFT JOIN links USING (pairing_id)
    GROUP BY group_id
) USING (group_id)
