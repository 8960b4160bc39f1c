-- uses: explode_videos
SELECT table_name, column_name, key_value, count(*) AS child_rows
FROM (
    SELECT 'pairings', 'label_id', label_id FROM pairings ANTI JOIN media_labels USING (label_id)
    UNION ALL
    SELECT 'bronze_engagement', 'label_id', label_id
    FROM bronze_engagement ANTI JOIN media_labels USING (label_id)
    UNION ALL
    SELECT 'bronze_engagement', 'pairing_id', pairing_id
    FROM bronze_engagement ANTI JOIN pairings USING (pairing_id)
    UNION ALL
    SELECT 'bronze_search_interest', 'pairing_id', pairing_id
    FROM bronze_search_interest ANTI JOIN pairings USING (pairing_id)
    UNION ALL
    SELECT 'bronze_engagement', 'video_id', video_id
    FROM bronze_engagement ANTI JOIN explode_videos USING (video_id)
) AS orphans (table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
