SELECT catalog_position, pairing_id, label_id, genre,
    coalesce(trend_keyword, artist_1 || ' ' || artist_2) AS keyword, trend_keyword IS NULL AS is_fallback
FROM pairings
