-- uses: current_labels, current_pairings, bridge_pairing_video
SELECT pairing_id, label_id, label_name, has_mascot_program, genre, artist_1, artist_2, series,
    coalesce(trend_keyword, artist_1 || ' ' || artist_2) AS keyword,
    (SELECT count(*) FROM bridge_pairing_video AS link WHERE link.pairing_id = entry.pairing_id) AS video_count
FROM current_pairings AS entry
LEFT JOIN current_labels USING (label_id)
