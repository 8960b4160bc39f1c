-- uses: readable_documents
SELECT document_id, (place - 1)::INTEGER AS entry_position,
    entry ->> 'pairing_id' AS pairing_id, entry ->> 'label_id' AS label_id, entry ->> 'genre' AS genre,
    entry ->> 'artist_1' AS artist_1, entry ->> 'artist_2' AS artist_2,
    entry ->> 'trend_keyword' AS trend_keyword, entry ->> 'series' AS series,
    json_transform(json_extract(entry, '$.video_ids'), '["VARCHAR"]') AS video_ids
FROM readable_documents, unnest(json_extract(content, '$.pairings[*]')) WITH ORDINALITY AS listed (entry, place)
