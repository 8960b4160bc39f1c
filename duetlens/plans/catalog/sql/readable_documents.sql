SELECT *
FROM (SELECT document_id, saved_at, TRY_CAST(body AS JSON) AS content FROM catalog_documents)
WHERE json_type(content, '$.pairings') = 'ARRAY' AND NOT EXISTS (
    FROM unnest(json_extract(content, '$.pairings[*]')) AS listed (entry)
    WHERE json_type(entry) <> 'OBJECT'
        OR json_type(entry, '$.video_ids') NOT IN ('ARRAY', 'NULL')
        OR list_bool_or([
            kind NOT IN ('VARCHAR', 'NULL')
            FOR kind IN json_type(entry, '$.video_ids[*]') || json_type(entry, [
                '$.pairing_id', '$.label_id', '$.genre', '$.artist_1', '$.artist_2', '$.trend_keyword', '$.series'
            ])
        ])
)
