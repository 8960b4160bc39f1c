SELECT catalog_position, pairing_id, issue
FROM (
    SELECT catalog_position, pairing_id,
        list_bool_or([coalesce(trim(f, ' '), '') = '' FOR f IN [pairing_id, label_id, genre, artist_1, artist_2]])
            AS missing_field,
        label_id IS NOT NULL AND NOT EXISTS (FROM media_labels AS l WHERE l.label_id = entry.label_id)
            AS unknown_label,
        coalesce(trim(trend_keyword, ' '), '') = '' AS no_keyword,
        coalesce(len(video_ids), 0) = 0 AS no_videos,
        list_bool_or([NOT regexp_full_match(coalesce(v, ''), '[A-Za-z0-9_-]+') FOR v IN video_ids]) AS bad_video_id,
        list_unique(video_ids) < list_count(video_ids) AS repeated_video,
        EXISTS (
            FROM pairings AS other
            WHERE other.pairing_id = entry.pairing_id
                AND (other.label_id IS DISTINCT FROM entry.label_id OR other.genre IS DISTINCT FROM entry.genre)
        ) AS conflicting_entry
    FROM pairings AS entry
)
UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (catalog_position, pairing_id))))
WHERE applies
