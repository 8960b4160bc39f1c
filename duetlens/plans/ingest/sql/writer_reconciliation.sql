-- uses: load_engagement_records
SELECT snapshot_date, sum(lines)::BIGINT AS raw_rows,
    count(*) FILTER (writers = ['primary']) AS primary_only,
    count(*) FILTER (writers = ['backup']) AS backup_only,
    count(*) FILTER (len(writers) = 2) AS in_both,
    count(*) FILTER (readings = 2) AS differing
FROM (
    SELECT snapshot_date, sum(lines) AS lines, list(writer) AS writers,
        count(DISTINCT [view_count, like_count, comment_count]) AS readings
    FROM (
        SELECT *, count(*) OVER (PARTITION BY writer, snapshot_date, video_id, pairing_id) AS lines
        FROM load_engagement_records
        WHERE writer IN ('primary', 'backup')
        QUALIFY row_number() OVER (
            PARTITION BY writer, snapshot_date, video_id, pairing_id
            ORDER BY ingested_at DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST,
                view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
        ) = 1
    )
    GROUP BY snapshot_date, video_id, pairing_id
)
GROUP BY snapshot_date
