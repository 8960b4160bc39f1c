SELECT load_id, line_no, writer,
    CASE WHEN regexp_full_match(content ->> 'snapshot_date', '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(content ->> 'snapshot_date' AS DATE) END AS snapshot_date,
    content ->> 'pairing_id' AS pairing_id, content ->> 'label_id' AS label_id,
    content ->> 'genre' AS genre, content ->> 'video_id' AS video_id,
    TRY_CAST(regexp_extract(content ->> 'view_count', '^[+-]?\d+$') AS BIGINT) AS view_count,
    TRY_CAST(regexp_extract(content ->> 'like_count', '^[+-]?\d+$') AS BIGINT) AS like_count,
    TRY_CAST(regexp_extract(content ->> 'comment_count', '^[+-]?\d+$') AS BIGINT) AS comment_count,
    CASE WHEN regexp_full_match(content ->> 'ingested_at', '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN TRY_CAST(content ->> 'ingested_at' AS TIMESTAMPTZ) END AS ingested_at,
    CASE
        WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_line'
        WHEN (content ->> 'snapshot_date') IS NOT NULL AND snapshot_date IS NULL THEN 'bad_snapshot_date'
        WHEN json_type(content, '$.pairing_id') NOT IN ('VARCHAR', 'NULL') THEN 'bad_pairing_id'
        WHEN json_type(content, '$.label_id') NOT IN ('VARCHAR', 'NULL') THEN 'bad_label_id'
        WHEN json_type(content, '$.genre') NOT IN ('VARCHAR', 'NULL') THEN 'bad_genre'
        WHEN json_type(content, '$.video_id') NOT IN ('VARCHAR', 'NULL') THEN 'bad_video_id'
        WHEN (content ->> 'view_count') IS NOT NULL AND view_count IS NULL THEN 'bad_view_count'
        WHEN (content ->> 'like_count') IS NOT NULL AND like_count IS NULL THEN 'bad_like_count'
        WHEN (content ->> 'comment_count') IS NOT NULL AND comment_count IS NULL THEN 'bad_comment_count'
        WHEN (content ->> 'ingested_at') IS NOT NULL AND ingested_at IS NULL THEN 'bad_ingested_at'
    END AS fault
FROM (SELECT *, TRY_CAST(payload AS JSON) AS content FROM engagement_records)
