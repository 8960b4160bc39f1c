SELECT catalog_position, pairing_id, label_id, genre,
    (generate_subscripts(video_ids, 1) - 1)::INTEGER AS video_position, unnest(video_ids) AS video_id
FROM pairings
