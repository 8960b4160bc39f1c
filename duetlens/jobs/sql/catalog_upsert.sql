-- uses: catalog_load, current_pairings
WITH
stored AS (
    SELECT pairing_id, struct_pack(label_id, genre, artist_1, artist_2, trend_keyword, series, video_ids) AS was
    FROM current_pairings
),
edits AS (
    SELECT pairing_id, document_id,
        struct_pack(label_id, genre, artist_1, artist_2, trend_keyword, series, video_ids) AS edited
    FROM catalog_load
    JOIN catalog_documents USING (document_id)
    WHERE pairing_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pairing_id ORDER BY saved_at DESC, document_id DESC, entry_position DESC
    ) = 1
)
SELECT pairing_id, unnest(coalesce(edited, was)), document_id,
    CASE
        WHEN was IS NULL THEN 'added'
        WHEN edited IS NULL OR edited IS NOT DISTINCT FROM was THEN 'kept'
        ELSE 'replaced'
    END AS outcome
FROM stored
FULL JOIN edits USING (pairing_id)
